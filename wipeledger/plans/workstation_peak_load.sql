WITH days AS (
    SELECT *, unnest(range(date_trunc('day', started), ended, INTERVAL 1 DAY)) AS midnight
    FROM distinct_records
    WHERE r_workstation IS NOT NULL AND ended > started AND ended <= started + INTERVAL 7 DAY
),
runs AS (
    SELECT
        record_id, r_workstation,
        midnight::DATE AS day,
        epoch(greatest(started, midnight))::BIGINT AS since,
        epoch(least(ended, midnight + INTERVAL 1 DAY))::BIGINT AS until
    FROM days
),
placed AS (
    SELECT
        *,
        list(until) OVER (PARTITION BY r_workstation, day ORDER BY since) AS ends_of_begun,
        max(until) OVER (
            PARTITION BY r_workstation, day ORDER BY since, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered
    FROM runs
)
SELECT
    r_workstation, day,
    count(*) AS erasures,
    max(len([other FOR other IN ends_of_begun IF other > since])) AS peak,
    sum(greatest(until - greatest(since, covered), 0))::BIGINT AS busy_seconds,
    sum(until - since)::BIGINT AS erasure_seconds
FROM placed
GROUP BY ALL

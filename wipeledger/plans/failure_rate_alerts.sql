WITH daily AS (
    SELECT r_workstation, started::DATE AS day, count(*) AS erasures, count(*) FILTER (NOT is_pass) AS failed
    FROM distinct_records
    WHERE started IS NOT NULL AND r_workstation IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (sum(erasures) OVER earlier)::BIGINT AS base_erasures, (sum(failed) OVER earlier)::BIGINT AS base_failed
    FROM daily
    WINDOW earlier AS (ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, failed / erasures AS failure_rate, base_failed / base_erasures AS base_rate
FROM compared
WHERE failed >= 3 AND base_erasures >= 10 AND failed * base_erasures > 2 * base_failed * erasures

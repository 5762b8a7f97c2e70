WITH changes AS (
    SELECT *, [result, r_location] IS DISTINCT FROM lag([result, r_location]) OVER in_time AS opens
    FROM serial_attempts
    WINDOW in_time AS (PARTITION BY serial ORDER BY erased_at, record_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY serial ORDER BY erased_at, record_id) AS period_no
    FROM changes
)
SELECT
    serial, period_no, result, r_location,
    min(erased_at) AS valid_from,
    lead(min(erased_at)) OVER (PARTITION BY serial ORDER BY period_no) AS valid_to,
    count(*) AS records
FROM numbered
GROUP BY serial, period_no, result, r_location

WITH pairs AS (
    SELECT
        serial, is_pass,
        r_location AS from_location,
        lead(r_location) OVER in_time AS to_location,
        epoch(lead(erased_at) OVER in_time) - epoch(erased_at) AS gap
    FROM serial_attempts
    WHERE serial <> 'N/A' AND serial NOT SIMILAR TO '0+'
    WINDOW in_time AS (PARTITION BY serial ORDER BY erased_at, record_id)
)
SELECT from_location, to_location, count(*) AS returns, count(DISTINCT serial) AS serials, avg(gap) / 86400 AS mean_days
FROM pairs
WHERE is_pass AND gap >= 86400
GROUP BY ALL

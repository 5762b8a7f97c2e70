WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY serial ORDER BY erased_at, record_id) AS attempt FROM serial_attempts
),
devices AS (
    SELECT r_location, r_place, min(attempt) FILTER (is_pass) OVER (PARTITION BY serial) AS needed
    FROM numbered
    QUALIFY attempt = 1
)
SELECT
    r_location, r_place,
    count(*) AS serials,
    count(*) FILTER (needed = 1) AS first_pass,
    count(*) FILTER (needed > 1) AS later_pass,
    count(*) - count(needed) AS never_passed,
    count(*) FILTER (needed = 1) / count(*) AS first_pass_rate,
    avg(needed) AS mean_attempts
FROM devices
GROUP BY ALL

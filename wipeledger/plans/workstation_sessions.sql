WITH pauses AS (
    SELECT *, epoch(started) - lag(epoch(started)) OVER (PARTITION BY r_workstation ORDER BY started) AS pause
    FROM distinct_records
    WHERE started IS NOT NULL AND r_workstation IS NOT NULL
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY r_workstation ORDER BY started) AS session_no
    FROM pauses
)
SELECT
    r_workstation,
    session_no::INTEGER AS session_no,
    min(started) AS first_start,
    max(started) AS last_start,
    count(*) AS erasures,
    count(*) FILTER (is_pass) AS passed,
    count(DISTINCT technician_name) AS technicians
FROM numbered
GROUP BY ALL

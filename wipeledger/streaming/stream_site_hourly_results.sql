SELECT
    r_location, r_place,
    date_trunc('hour', erased_at) AS hour_start,
    count(*) AS erasures,
    count(*) FILTER (is_pass) AS passed,
    count(*) FILTER (NOT is_pass) AS failed
FROM distinct_records
WHERE erased_at IS NOT NULL
GROUP BY ALL

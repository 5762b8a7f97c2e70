SELECT
    r_location, r_place,
    started::DATE AS day,
    count(*) AS erasures,
    count(*) FILTER (is_pass) AS passed,
    count(*) FILTER (NOT is_pass) AS failed,
    avg(is_pass::INTEGER) AS pass_rate,
    count(DISTINCT nullif(serial, '')) AS serials,
    count(DISTINCT r_workstation) AS workstations
FROM distinct_records
WHERE document_id IS NOT NULL
GROUP BY ALL

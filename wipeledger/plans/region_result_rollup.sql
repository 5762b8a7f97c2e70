SELECT
    (4 - bit_count(grouping(r_region, r_country, r_location, r_place)))::INTEGER AS level,
    r_region, r_country, r_location, r_place,
    count(*) AS erasures,
    count(*) FILTER (is_pass) AS passed,
    count(DISTINCT document_id) AS documents,
    coalesce(sum(capacity_bytes) FILTER (is_pass), 0) / 1e9 AS erased_gb
FROM distinct_records
GROUP BY ROLLUP (r_region, r_country, r_location, r_place)
HAVING count(*) > 0

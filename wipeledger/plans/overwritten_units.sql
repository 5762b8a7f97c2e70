SELECT
    file_name,
    max(record_id) AS kept_record_id,
    count(*) - 1 AS overwritten,
    count(DISTINCT document_id) AS documents,
    count(DISTINCT system_serial) AS devices,
    count(DISTINCT r_location) AS locations
FROM distinct_records
GROUP BY file_name
HAVING count(*) > 1

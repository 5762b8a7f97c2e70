SELECT
    record_id, loaded_at, copies, document_id, target_serial, erasure_state,
    left(r_location, 4000) AS r_location,
    left(r_place, 4000) AS r_place,
    left(r_region, 4000) AS r_region,
    left(r_country, 4000) AS r_country,
    left(r_process, 4000) AS r_process,
    left(r_workstation, 4000) AS r_workstation,
    left(technician_name, 4000) AS technician_name,
    left(comments, 4000) AS comments
FROM distinct_records
WHERE document_id IS NOT NULL

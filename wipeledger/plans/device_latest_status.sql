SELECT
    serial, record_id, result, erased_at AS last_at, document_id, model, r_location, r_place,
    count(*) OVER device AS attempts,
    count(*) FILTER (is_pass) OVER device AS passes,
    min(erased_at) OVER device AS first_at
FROM serial_attempts
WINDOW device AS (PARTITION BY serial)
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY erased_at DESC, record_id DESC) = 1

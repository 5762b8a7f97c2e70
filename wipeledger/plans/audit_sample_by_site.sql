WITH erased AS (
    SELECT DISTINCT r_location, r_place, date_trunc('month', started)::DATE AS month, document_id
    FROM typed
    WHERE is_pass AND document_id IS NOT NULL AND started IS NOT NULL
)
SELECT
    *,
    (row_number() OVER (PARTITION BY r_location, r_place, month ORDER BY sha256(document_id)))::INTEGER AS draw_no,
    count(*) OVER (PARTITION BY r_location, r_place, month) AS population
FROM erased
QUALIFY draw_no <= ceil(population / 20)

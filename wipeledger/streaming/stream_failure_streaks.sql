WITH runs AS (
    SELECT
        *,
        count(*) FILTER (is_pass) OVER (PARTITION BY r_workstation ORDER BY erased_at, record_id) AS passes_so_far,
        count(*) FILTER (is_pass) OVER (PARTITION BY r_workstation) AS all_passes
    FROM distinct_records
    WHERE erased_at IS NOT NULL AND r_workstation IS NOT NULL
)
SELECT
    r_workstation,
    first(record_id ORDER BY erased_at, record_id) AS first_record_id,
    min(erased_at) AS first_at,
    max(erased_at) AS last_at,
    count(*) AS failures,
    passes_so_far < all_passes AS ended
FROM runs
WHERE NOT is_pass
GROUP BY r_workstation, passes_so_far, all_passes
HAVING count(*) >= 3

WITH expected AS (
    SELECT file_name, count(*) AS expecting, max(loaded_at) AS last_loaded_at FROM typed GROUP BY file_name
)
SELECT
    file_name,
    CASE
        WHEN modified_at IS NULL THEN 'missing'
        WHEN expecting IS NULL THEN 'orphan'
        WHEN modified_at < last_loaded_at THEN 'stale'
        ELSE 'current'
    END AS status,
    coalesce(expecting, 0) AS records,
    last_loaded_at, modified_at
FROM expected FULL JOIN unit_files USING (file_name)

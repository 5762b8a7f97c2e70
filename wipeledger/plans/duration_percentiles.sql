SELECT
    erasure_standard_name, target_type, capacity_bytes,
    count(*) AS erasures,
    avg(elapsed) AS mean_seconds,
    list(elapsed ORDER BY elapsed)[(50 * count(*) + 99) // 100] AS p50,
    list(elapsed ORDER BY elapsed)[(90 * count(*) + 99) // 100] AS p90,
    list(elapsed ORDER BY elapsed)[(99 * count(*) + 99) // 100] AS p99,
    max(elapsed) AS max_seconds
FROM distinct_records
WHERE is_pass AND elapsed IS NOT NULL
GROUP BY ALL

WITH readings AS (
    SELECT * FROM typed
    WHERE battery_serial IS NOT NULL AND health IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY battery_serial)
)
SELECT
    manufacturer, model,
    count(*) AS batteries,
    avg(health) AS mean_health,
    min(health) AS min_health,
    count(*) FILTER (health < 80) AS worn,
    avg(cycles) AS mean_cycles
FROM readings
GROUP BY ALL

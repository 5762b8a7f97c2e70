WITH readings AS (
    SELECT * FROM typed
    WHERE battery_serial IS NOT NULL AND health IS NOT NULL AND cycles IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY battery_serial)
),
lines AS (
    SELECT
        model,
        count(*) AS batteries,
        regr_intercept(health, cycles) AS intercept,
        regr_slope(health, cycles) AS slope
    FROM readings
    GROUP BY model
    HAVING count(*) >= 5 AND count(DISTINCT cycles) >= 2
)
SELECT model, batteries, intercept, slope, sqrt(avg((health - intercept - slope * cycles) ^ 2)) AS rmse
FROM lines JOIN readings USING (model)
GROUP BY ALL

WITH arrivals AS (
    SELECT DISTINCT
        report_id, report_date,
        received_at::DATE AS received_day,
        floor((epoch_us(received_at) - epoch_us(report_date)) / 1e6)::BIGINT AS lag
    FROM reports
),
bounded AS (
    SELECT *, (SELECT max(report_date) FROM arrivals WHERE received_day < arrival.received_day) AS bound
    FROM arrivals AS arrival
)
SELECT
    received_day,
    count(*) AS reports,
    count(*) - count(lag) AS undated,
    count(*) FILTER (lag < 0) AS early,
    count(*) FILTER (lag > 86400) AS late,
    list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag,
    max(lag) AS max_lag,
    count(*) FILTER (report_date < bound) AS missed
FROM bounded
GROUP BY received_day

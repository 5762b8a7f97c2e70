WITH reasons AS (
    SELECT
        manufacturer, model,
        coalesce(nullif(trim(
            regexp_replace(regexp_replace(lower(failure_message), '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' '
        ), ''), '(none)') AS reason,
        count(*) AS failures
    FROM distinct_records
    WHERE NOT is_pass
    GROUP BY ALL
)
SELECT
    manufacturer, model,
    (row_number() OVER (PARTITION BY manufacturer, model ORDER BY failures DESC, reason))::INTEGER AS rank,
    reason, failures,
    failures / sum(failures) OVER (PARTITION BY manufacturer, model) AS share
FROM reasons
QUALIFY rank <= 3

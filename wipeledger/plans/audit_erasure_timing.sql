WITH clocked AS (
    SELECT *, date_diff('second', started, ended) AS clock_seconds FROM typed
),
checked AS (
    SELECT record_id, clock_seconds, elapsed, unnest([
        CASE WHEN started IS NULL THEN 'bad_start' END,
        CASE WHEN ended IS NULL THEN 'bad_end' END,
        CASE WHEN elapsed IS NULL THEN 'bad_elapsed' END,
        CASE WHEN clock_seconds < 0 THEN 'ends_before_start' END,
        CASE WHEN clock_seconds >= 0 AND abs(clock_seconds - elapsed) > 1 THEN 'elapsed_differs' END
    ]) AS issue
    FROM clocked
)
SELECT record_id, issue, clock_seconds, elapsed AS elapsed_seconds FROM checked WHERE issue IS NOT NULL

-- Views of the record archive that the queries' equivalent SQL (DuckDB dialect) is written on.
WITH typed AS (
    SELECT
        *,
        replace(target_serial, 'IMEI:', '') AS serial,
        erasure_state IS NOT DISTINCT FROM 'Successful' AS is_pass,
        if(erasure_state = 'Successful', 'Pass', 'Fail') AS result,
        'DATAWIPE_' || coalesce(serial, 'None') || '_' || result || '.xml' AS file_name,
        CASE WHEN start_time SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d' AND start_time >= '0001'
            THEN try_cast(start_time AS TIMESTAMP) END AS started,
        CASE WHEN end_time SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d' AND end_time >= '0001'
            THEN try_cast(end_time AS TIMESTAMP) END AS ended,
        CASE WHEN erasure_timestamp SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]([01]\d|2[0-3])[0-5]\d'
                AND erasure_timestamp >= '0001'
            THEN make_timestamp(epoch_us(try_strptime(erasure_timestamp, '%Y-%m-%dT%H:%M:%S%z'))) END AS erased_at,
        CASE WHEN log_date SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]([01]\d|2[0-3])[0-5]\d' AND log_date >= '0001'
            THEN make_timestamp(epoch_us(try_strptime(log_date, '%Y-%m-%dT%H:%M:%S%z'))) END AS logged_at,
        CASE WHEN elapsed_time SIMILAR TO '\d{2,4}:[0-5]\d:[0-5]\d'
            THEN epoch(try_cast(elapsed_time AS INTERVAL))::BIGINT END AS elapsed,
        CASE WHEN target_capacity SIMILAR TO '\d{1,18}' THEN target_capacity::BIGINT END AS capacity_bytes,
        CASE WHEN battery_cycles SIMILAR TO '\d{1,18}' THEN battery_cycles::BIGINT END AS cycles,
        CASE WHEN battery_capacity_current SIMILAR TO '\d{1,18}' AND battery_capacity_design SIMILAR TO '\d{1,18}'
            THEN 100 * nullif(battery_capacity_current::DOUBLE, 0) / nullif(battery_capacity_design::DOUBLE, 0)
            END AS health
    FROM erasure_records
),
first_copies AS (
    SELECT min(record_id) AS record_id, count(*) AS copies, * EXCLUDE (record_id, loaded_at)
    FROM erasure_records
    GROUP BY ALL
),
distinct_records AS (
    SELECT typed.*, copies FROM typed JOIN first_copies USING (record_id)
),
serial_attempts AS (
    SELECT * FROM distinct_records WHERE serial <> '' AND erased_at IS NOT NULL
)

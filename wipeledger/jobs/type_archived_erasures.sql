SELECT
    record_id, serial, result,
    erased_at AS started_utc,
    logged_at AS logged_utc,
    started AS started_local,
    ended AS ended_local,
    elapsed AS elapsed_seconds,
    capacity_bytes, cycles,
    (
        list_count([erasure_timestamp, log_date, start_time, end_time, elapsed_time, target_capacity, battery_cycles])
        - list_count([erased_at, logged_at, started, ended])
        - list_count([elapsed, capacity_bytes, cycles])
    )::INTEGER AS unreadable
FROM typed

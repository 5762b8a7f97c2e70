WITH judged AS (
    SELECT *, CASE
        WHEN find_my_iphone = 'On' THEN 'owner_lock'
        WHEN mdm_status = 'Enrolled' THEN 'managed'
        WHEN NOT is_pass THEN 'failed'
    END AS reason
    FROM serial_attempts
),
since_last_clear AS (
    SELECT * FROM judged
    QUALIFY bool_and(reason IS NOT NULL) OVER (PARTITION BY serial ORDER BY erased_at DESC, record_id DESC)
)
SELECT
    serial, record_id, reason, r_location,
    count(*) OVER (PARTITION BY serial) AS blocked_attempts,
    min(erased_at) OVER (PARTITION BY serial) AS held_since
FROM since_last_clear
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY erased_at DESC, record_id DESC) = 1

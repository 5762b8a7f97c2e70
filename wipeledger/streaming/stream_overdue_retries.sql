WITH followed AS (
    SELECT record_id, serial, erased_at AS failed_at, (
        SELECT min(erased_at) FROM serial_attempts
        WHERE is_pass AND serial = failure.serial
            AND erased_at > failure.erased_at AND erased_at <= failure.erased_at + INTERVAL 24 HOUR
    ) AS passed_at
    FROM serial_attempts AS failure
    WHERE NOT is_pass
)
SELECT *, CASE
    WHEN passed_at IS NOT NULL THEN 'recovered'
    WHEN (SELECT max(erased_at) FROM serial_attempts) > failed_at + INTERVAL 24 HOUR THEN 'overdue'
    ELSE 'waiting'
END AS status
FROM followed

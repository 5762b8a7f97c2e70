WITH checked AS (
    SELECT record_id, target_serial, imei, unnest([
        CASE WHEN document_id IS NULL THEN 'no_document_id' END,
        CASE WHEN coalesce(serial, '') = '' THEN 'no_serial' END,
        CASE WHEN serial SIMILAR TO '0+' THEN 'placeholder' END,
        CASE WHEN imei NOT SIMILAR TO '\d{15}' THEN 'imei_format' END,
        CASE WHEN imei SIMILAR TO '\d{15}' AND list_sum([
            weighted // 10 + weighted % 10
            FOR weighted IN [try_cast(imei[place] AS INTEGER) * (2 - place % 2) FOR place IN range(1, 16)]
        ]) % 10 <> 0 THEN 'imei_check_digit' END,
        CASE WHEN imei SIMILAR TO '\d{15}' AND serial SIMILAR TO '\d{15}' AND imei <> serial THEN 'imei_differs' END
    ]) AS issue
    FROM typed
)
SELECT record_id, issue, target_serial, imei FROM checked WHERE issue IS NOT NULL

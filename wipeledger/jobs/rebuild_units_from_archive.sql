WITH units AS (
    SELECT file_name, record_id, MAP {
        'SERIAL_NUMBER': serial, 'OPERATOR_NAME': '', 'LOGGED_IN_USER_NAME': '', 'TIMESTAMP': start_time,
        'RESULT': result, 'MESSAGE': '', 'SOFTWARE_NAME': os_name, 'SOFTWARE_VER': os_version,
        'OEM_NAME': manufacturer, 'MODEL_NAME': model, 'MODEL_REGION_NAME': internal_model,
        'WORKSTATION_NAME': '', 'STATION_TABLENAME': '', 'JAILBROKEN': '', 'LOT_NUMBER': '',
        'REFERENCE_NUMBER': '', 'TRANSACTION_ID': '', 'FMIP_STATUS': find_my_iphone, 'COLOR': device_color,
        'CAPACITY': target_capacity, 'CARRIER': '', 'CUSTOM_CARRIER': '', 'SERIAL_NUMBER2': '',
        'PLATFORM': os_name, 'STATUS': erasure_state, 'PERFORM_FIRMWARE_CHECK': '', 'CARRIER_ALIAS': ''
    } AS fields
    FROM distinct_records
    QUALIFY record_id = max(record_id) OVER (PARTITION BY file_name)
)
SELECT
    file_name,
    record_id,
    array_to_string(
        ['<?xml version=''1.0'' encoding=''utf-8''?>', '<DATAWIPE>', '  <UNIT>']
        || [
            '    <' || field.key || '>'
            || replace(replace(replace(replace(
                coalesce(field.value, 'None'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(13), '&#13;')
            || '</' || field.key || '>'
            FOR field IN map_entries(fields)
        ]
        || ['  </UNIT>', '</DATAWIPE>', ''],
        chr(10)
    ) AS unit_xml
FROM units

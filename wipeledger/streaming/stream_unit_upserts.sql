SELECT
    coalesce(serial, 'None') AS SERIAL_NUMBER,
    result AS RESULT,
    record_id,
    coalesce(start_time, 'None') AS TIMESTAMP,
    coalesce(os_name, 'None') AS SOFTWARE_NAME,
    coalesce(os_version, 'None') AS SOFTWARE_VER,
    coalesce(manufacturer, 'None') AS OEM_NAME,
    coalesce(model, 'None') AS MODEL_NAME,
    coalesce(internal_model, 'None') AS MODEL_REGION_NAME,
    coalesce(find_my_iphone, 'None') AS FMIP_STATUS,
    coalesce(device_color, 'None') AS COLOR,
    coalesce(target_capacity, 'None') AS CAPACITY,
    coalesce(os_name, 'None') AS PLATFORM,
    coalesce(erasure_state, 'None') AS STATUS
FROM typed
QUALIFY record_id = max(record_id) OVER (PARTITION BY file_name)

SELECT name, country, lat, lon, ts, 'bootstrap' AS source, 'forecast' AS kind, dt, temp, feels_like, humidity,
    wind_speed, description
FROM accepted_rows r WHERE r.kind = 'history'
QUALIFY row_number() OVER (PARTITION BY name, country, ts ORDER BY batch_id, file_path, doc_id, item_no) = 1

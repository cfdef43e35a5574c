SELECT name, country, doc_id, lat, lon, ts, temp, feels_like, humidity, wind_speed, description
FROM observed WHERE name IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, country ORDER BY ts DESC, doc_id) = 1

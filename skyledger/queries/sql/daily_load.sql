SELECT name, country, lat, lon, ts, dt, temp, feels_like, humidity, wind_speed, description
FROM (SELECT *, coalesce(country, '') AS country_key, 'openweather' AS source FROM accepted_rows)
ANTI JOIN stored_keys USING (name, country_key, ts, source, kind)
WHERE kind = 'current' AND ts::DATE = fetched_at::DATE
QUALIFY row_number() OVER (PARTITION BY name, country, ts ORDER BY run_id, doc_id) = 1

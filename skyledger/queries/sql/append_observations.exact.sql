SELECT city_id, ts, source, kind, dt, temp, feels_like, humidity, wind_speed, description
FROM (
    SELECT s.*, city_id, 'openweather' AS source, 'current' AS kind
    FROM staged s JOIN place_ids p ON s.name = p.name AND s.country IS NOT DISTINCT FROM p.country
) ANTI JOIN weather_raw USING (city_id, ts, source, kind)
WHERE ts IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY city_id, ts)

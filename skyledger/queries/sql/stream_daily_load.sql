WITH placed AS (
    SELECT * REPLACE (first_value(lat) OVER newest AS lat, first_value(lon) OVER newest AS lon),
        coalesce(country, '') AS country_key, 'openweather' AS source
    FROM observed WHERE name IS NOT NULL WINDOW newest AS (PARTITION BY name, country ORDER BY doc_id DESC)
)
SELECT name, country, lat, lon, ts, temp, feels_like, humidity, wind_speed, description
FROM placed ANTI JOIN stored_keys USING (name, country_key, ts, source, kind)
WHERE ts::DATE = fetched_at::DATE
QUALIFY doc_id = min(doc_id) OVER (PARTITION BY name, country, ts)

SELECT name, country, ts, doc_id, temp, feels_like, humidity, wind_speed, description
FROM observed WHERE name IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND description IS NOT NULL
QUALIFY doc_id = min(doc_id) OVER (PARTITION BY name, country, ts)

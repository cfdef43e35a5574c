SELECT row_id, f.id AS fact_id, f.city_id, f.ts,
    concat_ws(',', if(s.temp IS DISTINCT FROM f.temp, 'temp', NULL),
        if(s.feels_like IS DISTINCT FROM f.feels_like, 'feels_like', NULL),
        if(s.humidity IS DISTINCT FROM f.humidity, 'humidity', NULL),
        if(s.wind_speed IS DISTINCT FROM f.wind_speed, 'wind_speed', NULL),
        if(s.description IS DISTINCT FROM f.description, 'description', NULL)) AS changed_fields,
    f.temp AS stored_temp, s.temp AS staged_temp
FROM staged s
JOIN place_ids p ON s.name = p.name AND s.country IS NOT DISTINCT FROM p.country
JOIN (SELECT * FROM measured WHERE source = 'openweather' QUALIFY id = min(id) OVER (PARTITION BY city_id, ts)) f
    ON f.city_id = p.city_id AND f.ts = s.ts
WHERE changed_fields <> ''

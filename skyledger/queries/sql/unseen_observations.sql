SELECT row_id, city_id, ts
FROM staged s
JOIN place_ids p ON s.name = p.name AND s.country IS NOT DISTINCT FROM p.country
ANTI JOIN (SELECT * FROM measured WHERE source = 'openweather') USING (city_id, ts)
WHERE ts IS NOT NULL

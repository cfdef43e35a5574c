-- Brute force: the haversine distance from every location and city to every city.
SELECT a.location_id, a.city_id AS from_id, b.city_id, b.name,
    round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))))::BIGINT AS metres
FROM (SELECT * FROM locations UNION ALL BY NAME SELECT * FROM cities) a, located_cities b
WHERE a.lat BETWEEN -90 AND 90 AND a.lon BETWEEN -180 AND 180

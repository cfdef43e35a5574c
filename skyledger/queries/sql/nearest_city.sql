SELECT l.location_id, city_id, d.name AS city_name, metres AS distance_m
FROM locations l LEFT JOIN distances d ON l.location_id = d.location_id AND metres <= 50000
QUALIFY row_number() OVER (PARTITION BY l.location_id ORDER BY metres, city_id) = 1

WITH checked AS (
    SELECT *, count(DISTINCT (lat, lon)) OVER (PARTITION BY batch_id, name, country) AS positions
    FROM staged WHERE name IS NOT NULL
), newest AS (
    SELECT name, country, lat, lon FROM (SELECT * FROM checked QUALIFY max(positions) OVER (PARTITION BY batch_id) = 1)
    QUALIFY row_number() OVER (PARTITION BY name, country ORDER BY batch_id DESC) = 1
), matched AS (
    SELECT n.*, p.city_id FROM newest n LEFT JOIN place_ids p ON n.name = p.name
        AND n.country IS NOT DISTINCT FROM p.country
)
SELECT coalesce(c.name, m.name) AS name, coalesce(c.country, m.country) AS country, c.city_id AS stored_city_id,
    if(m.name IS NULL, c.lat, m.lat) AS lat, if(m.name IS NULL, c.lon, m.lon) AS lon,
    CASE WHEN c.name IS NULL THEN 'inserted'
        WHEN m.name IS NOT NULL AND (m.lat IS DISTINCT FROM c.lat OR m.lon IS DISTINCT FROM c.lon) THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM cities c FULL JOIN matched m ON c.city_id = m.city_id

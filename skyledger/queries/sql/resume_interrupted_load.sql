WITH checked AS (
    SELECT *, count(DISTINCT (lat, lon)) OVER (PARTITION BY batch_id, name, country) AS positions,
        coalesce(country, '') AS country_key, 'openweather' AS source, 'current' AS kind
    FROM staged WHERE name IS NOT NULL
), taken AS (
    SELECT * FROM checked QUALIFY bool_and(positions = 1 AND ts IS NOT NULL) OVER (PARTITION BY batch_id)
), entries AS (
    SELECT name, country, lat, lon, 1 AS precedence, -city_id AS turn, 1 AS city_rows FROM cities
    UNION ALL BY NAME SELECT name, country, lat, lon, 2 AS precedence, batch_id AS turn FROM taken
    UNION ALL BY NAME SELECT name, country, 0 AS precedence, 1 AS facts FROM weather_raw JOIN cities USING (city_id)
    UNION ALL BY NAME SELECT DISTINCT name, country, ts, 0 AS precedence, 1 AS facts, 1 AS added
    FROM taken ANTI JOIN stored_keys USING (name, country_key, ts, source, kind)
)
SELECT name, country, last(lat ORDER BY precedence, turn) AS lat, last(lon ORDER BY precedence, turn) AS lon,
    greatest(count(city_rows), 1) AS city_rows, count(facts) AS facts, count(added) AS added_facts
FROM entries GROUP BY name, country

WITH RECURSIVE links AS MATERIALIZED (
    SELECT from_id, city_id FROM distances WHERE from_id IS NOT NULL AND metres <= 10000
), reached AS (
    SELECT city_id, city_id AS other_id FROM cities
    UNION
    SELECT r.city_id, l.city_id FROM reached r JOIN links l ON l.from_id = r.other_id
)
SELECT city_id, min(other_id) AS area_id, count(*) AS area_size FROM reached GROUP BY city_id

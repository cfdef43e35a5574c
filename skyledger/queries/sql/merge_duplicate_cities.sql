WITH copies AS (
    SELECT *, min(city_id) OVER (PARTITION BY name, country) AS kept_id FROM cities
    QUALIFY count(*) OVER (PARTITION BY name, country) > 1
), judged AS (
    SELECT kept_id, city_id, id = min(id) OVER (PARTITION BY kept_id, ts, source, kind) AS survives
    FROM weather_raw JOIN copies USING (city_id)
), merged AS (
    SELECT kept_id, name, country, last(lat ORDER BY city_id) AS lat, last(lon ORDER BY city_id) AS lon,
        count(*) - 1 AS removed_cities
    FROM copies GROUP BY ALL
)
SELECT kept_id AS city_id, name, country, lat, lon, removed_cities, count(*) FILTER (survives) AS kept_facts,
    count(*) FILTER (survives AND judged.city_id <> kept_id) AS moved_facts,
        count(*) FILTER (NOT survives) AS removed_facts
FROM merged LEFT JOIN judged USING (kept_id) GROUP BY ALL

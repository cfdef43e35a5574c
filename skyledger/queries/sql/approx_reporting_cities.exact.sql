-- The sketches are exact up to 16,384 cities.
SELECT d.source, d.obs_date, count(*) FILTER (m.obs_date = d.obs_date) AS observations,
    count(DISTINCT city_id) FILTER (m.obs_date = d.obs_date) AS day_cities, count(DISTINCT city_id) AS week_cities
FROM (SELECT DISTINCT source, obs_date FROM measured) d
JOIN measured m ON m.source IS NOT DISTINCT FROM d.source AND m.obs_date BETWEEN d.obs_date - 6 AND d.obs_date
GROUP BY d.source, d.obs_date

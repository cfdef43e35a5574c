SELECT 'cities' AS table_name, NULL::DATE AS obs_date, count(*) AS row_count, min(city_id) AS min_id,
    max(city_id) AS max_id
FROM cities
UNION ALL
SELECT 'weather_raw', ts::DATE, count(*), min(id), max(id) FROM weather_raw GROUP BY ts::DATE

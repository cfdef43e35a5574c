SELECT month_start, ['city', 'country', NULL, 'all'][grouping(country, city_id) + 1] AS area_level, country, city_id,
    count(*) AS city_days, avg(temp_mean) AS temp_mean, min(temp_min) AS temp_min, max(temp_max) AS temp_max
FROM (SELECT *, date_trunc('month', obs_date)::DATE AS month_start FROM daily_temps JOIN cities USING (city_id))
GROUP BY month_start, ROLLUP (country, city_id)

SELECT country, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS observations
FROM temps JOIN cities USING (city_id) GROUP BY ALL

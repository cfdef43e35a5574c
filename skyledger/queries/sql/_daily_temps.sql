SELECT city_id, obs_date, avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max
FROM temps GROUP BY ALL

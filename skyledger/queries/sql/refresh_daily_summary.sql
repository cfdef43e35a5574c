SELECT city_id, obs_date, count(*) AS observations, min(temp) AS temp_min, max(temp) AS temp_max,
    avg(temp) AS temp_mean,
    max(id) AS last_id, coalesce(max(id) >= (SELECT min(id) FROM temps WHERE ts >= '2024-06-15'), false) AS refreshed
FROM temps GROUP BY city_id, obs_date

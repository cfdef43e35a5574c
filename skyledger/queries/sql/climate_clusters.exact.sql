SELECT city_id, avg(temp) AS temp_mean, avg(humidity) AS humidity_mean, avg(wind_speed) AS wind_mean
FROM temps WHERE humidity BETWEEN 0 AND 100 AND wind_speed BETWEEN 0 AND 115
GROUP BY city_id HAVING count(*) >= 10

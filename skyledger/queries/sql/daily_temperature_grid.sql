SELECT if(lat = 90, 89, floor(lat))::INT AS cell_lat, if(lon = 180, -180, floor(lon))::INT AS cell_lon, obs_date,
    count(*) AS city_count, avg(temp_mean) AS temp_mean, min(temp_min) AS temp_min, max(temp_max) AS temp_max
FROM daily_temps JOIN located_cities USING (city_id) GROUP BY ALL

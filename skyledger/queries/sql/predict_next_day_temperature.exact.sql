SELECT d.city_id, d.obs_date, p.temp_mean AS previous_temp, d.temp_mean AS actual_temp
FROM daily_temps d JOIN daily_temps p ON d.city_id = p.city_id AND d.obs_date = p.obs_date + 1
WHERE d.obs_date >= '2024-06-15'

SELECT d.city_id, d.obs_date, d.temp_mean, count(*)::INT AS baseline_days, avg(b.temp_mean) AS baseline_mean,
    CASE WHEN stddev_samp(b.temp_mean) >= 0.1 THEN stddev_samp(b.temp_mean) END AS baseline_sd,
    (d.temp_mean - baseline_mean) / baseline_sd AS z_score
FROM daily_temps d JOIN daily_temps b ON d.city_id = b.city_id AND d.obs_date - b.obs_date BETWEEN 1 AND 14
GROUP BY d.city_id, d.obs_date, d.temp_mean HAVING count(*) >= 7

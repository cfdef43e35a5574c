WITH RECURSIVE smoothed AS (
    SELECT d.city_id, d.obs_date, d.temp_mean, NULL::DOUBLE AS expected_temp, d.temp_mean AS temp_level,
        0::DOUBLE AS temp_trend
    FROM daily_temps d ANTI JOIN daily_temps p ON d.city_id = p.city_id AND d.obs_date = p.obs_date + 1
    UNION ALL
    SELECT d.city_id, d.obs_date, d.temp_mean, p.temp_level + p.temp_trend AS expected,
        0.5 * d.temp_mean + 0.5 * expected AS new_level, 0.1 * (new_level - p.temp_level) + 0.9 * p.temp_trend
    FROM daily_temps d JOIN smoothed p ON d.city_id = p.city_id AND d.obs_date = p.obs_date + 1
)
SELECT * FROM smoothed

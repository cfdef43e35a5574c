SELECT location_id, obs_date, sum(weight * temp_mean) / sum(weight) AS temp_estimate, count(*)::INT AS city_count,
    min(metres) AS nearest_m
FROM (
    SELECT *, pow(greatest(metres, 1000), -2) AS weight
    FROM distances JOIN daily_temps USING (city_id) WHERE location_id IS NOT NULL AND metres <= 30000
    QUALIFY row_number() OVER (PARTITION BY location_id, obs_date ORDER BY metres, city_id) <= 4
) GROUP BY ALL

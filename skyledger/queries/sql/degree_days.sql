SELECT *, sum(heating) OVER w AS heating_to_date, sum(cooling) OVER w AS cooling_to_date,
    (count(*) OVER w)::INT AS days_to_date
FROM (
    SELECT city_id, obs_date, (temp_min + temp_max) / 2 AS temp_mid, greatest(18 - temp_mid, 0) AS heating,
        greatest(temp_mid - 18, 0) AS cooling
    FROM daily_temps
) WINDOW w AS (PARTITION BY city_id, date_trunc('month', obs_date) ORDER BY obs_date)

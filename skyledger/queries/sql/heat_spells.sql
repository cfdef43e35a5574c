WITH hot AS (
    SELECT *, (obs_date - 1 IS DISTINCT FROM lag(obs_date) OVER (PARTITION BY city_id ORDER BY obs_date))::INT AS starts
    FROM daily_temps WHERE temp_max >= 30
)
SELECT city_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS hot_days,
    max(temp_max) AS peak_temp, first(obs_date ORDER BY temp_max DESC, obs_date) AS peak_date
FROM (SELECT *, sum(starts) OVER (PARTITION BY city_id ORDER BY obs_date) AS spell FROM hot)
GROUP BY city_id, spell HAVING count(*) >= 3

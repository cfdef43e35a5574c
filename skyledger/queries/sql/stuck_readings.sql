WITH kept AS (
    SELECT * FROM measured WHERE temp IS NOT NULL QUALIFY id = min(id) OVER (PARTITION BY city_id, ts)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY ts)
        - row_number() OVER (PARTITION BY city_id, temp, humidity, wind_speed ORDER BY ts) AS stretch
    FROM kept
)
SELECT city_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS observations, temp, humidity, wind_speed
FROM numbered GROUP BY city_id, temp, humidity, wind_speed, stretch
HAVING count(*) >= 3 AND max(ts) - min(ts) >= INTERVAL 24 HOURS

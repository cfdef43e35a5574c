WITH flanked AS (
    SELECT *, round(temp - lag(temp) OVER w, 6) AS rise, round(temp - lead(temp) OVER w, 6) AS fall,
        greatest(ts - lag(ts) OVER w, lead(ts) OVER w - ts) AS pause
    FROM temps WINDOW w AS (PARTITION BY city_id ORDER BY ts, id)
)
SELECT id, 'temp_range' AS check_name, city_id, ts, temp AS reading FROM measured WHERE temp NOT BETWEEN -90 AND 60
UNION ALL SELECT id, 'humidity_range', city_id, ts, humidity FROM measured WHERE humidity NOT BETWEEN 0 AND 100
UNION ALL SELECT id, 'wind_range', city_id, ts, wind_speed FROM measured WHERE wind_speed NOT BETWEEN 0 AND 115
UNION ALL SELECT id, 'temp_spike', city_id, ts, temp FROM flanked
WHERE pause <= INTERVAL 48 HOURS AND (rise >= 15 AND fall >= 15 OR rise <= -15 AND fall <= -15)

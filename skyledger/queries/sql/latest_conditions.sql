WITH latest AS (
    SELECT * FROM measured WHERE ts <= '2024-06-26 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY ts DESC, id) = 1
), earlier AS (
    SELECT m.city_id, m.ts AS earlier_ts, m.temp AS earlier_temp
    FROM measured m JOIN latest l ON m.city_id = l.city_id AND m.ts <= l.ts - INTERVAL 24 HOURS
    QUALIFY row_number() OVER (PARTITION BY m.city_id ORDER BY m.ts DESC, m.id) = 1
)
SELECT city_id, name, ts, temp, feels_like, humidity, wind_speed, description,
    (epoch_us(TIMESTAMP '2024-06-26 12:00:00') - epoch_us(ts)) / 3.6e9 AS age_hours, earlier_ts, earlier_temp
FROM cities LEFT JOIN latest USING (city_id) LEFT JOIN earlier USING (city_id)

WITH checked AS (
    SELECT *, nullif(regexp_extract(file_path, '/today_(\d{8})_\d{6}\.csv$', 1), '') AS file_day,
        count(DISTINCT (lat, lon)) OVER (PARTITION BY file_path, name, country) AS positions
    FROM csv_rows
), taken AS (
    SELECT * FROM checked
    QUALIFY bool_and(reason IS NULL AND (name IS NULL OR positions = 1 AND (ts IS NOT NULL OR file_day IS NOT NULL)))
        OVER (PARTITION BY file_path)
), placed AS (
    SELECT * REPLACE (first_value(lat) OVER newest AS lat, first_value(lon) OVER newest AS lon),
        coalesce(country, '') AS country_key, if(file_day IS NULL, 'bootstrap', 'openweather') AS source,
        if(file_day IS NULL, 'forecast', 'current') AS kind
    FROM taken WHERE name IS NOT NULL WINDOW newest AS (PARTITION BY name, country ORDER BY file_path DESC)
)
SELECT name, country, lat, lon, ts, source, kind, temp, feels_like, humidity, wind_speed, description
FROM placed ANTI JOIN stored_keys USING (name, country_key, ts, source, kind)
WHERE file_day IS NULL OR file_day = strftime(ts, '%Y%m%d')
QUALIFY row_number() OVER (PARTITION BY name, country, ts, source ORDER BY file_path, record_no) = 1

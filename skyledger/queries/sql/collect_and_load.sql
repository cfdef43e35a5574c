WITH recorded AS (
    SELECT location_id, kind, fetched_at::DATE AS day, doc_id, j IS NOT NULL AND http_status = 200 AS usable FROM bodies
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY kind, location_id, day)
), requests AS (
    SELECT *, unnest([DATE '2024-06-26', DATE '2024-06-30']) AS day
    FROM (SELECT *, unnest(['current', 'forecast']) AS kind FROM locations)
), answered AS (
    SELECT day, list_id, name || '_' || kind || '.json' AS file_name, kind, location_id, doc_id
    FROM requests LEFT JOIN recorded USING (location_id, kind, day)
    WHERE kind = 'current' OR doc_id IS NOT NULL
    QUALIFY bool_and(name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND usable IS TRUE)
        OVER (PARTITION BY day, list_id)
), landed AS (
    SELECT day, list_id, file_name, kind, doc_id FROM answered WHERE kind = 'current'
    QUALIFY location_id = max(location_id) OVER (PARTITION BY day, list_id, file_name)
), checked AS (
    SELECT *, count(DISTINCT (lat, lon)) OVER (PARTITION BY day, list_id, name, country) AS positions
    FROM landed JOIN doc_rows USING (kind, doc_id)
), taken AS (
    SELECT * FROM checked
    QUALIFY bool_and(sound AND (name IS NULL OR positions = 1)) OVER (PARTITION BY day, list_id)
), placed AS (
    SELECT * REPLACE (first_value(lat) OVER newest AS lat, first_value(lon) OVER newest AS lon),
        coalesce(country, '') AS country_key, 'openweather' AS source
    FROM taken WHERE name IS NOT NULL WINDOW newest AS (PARTITION BY name, country ORDER BY day DESC, list_id DESC)
)
SELECT name, country, lat, lon, ts, temp, feels_like, humidity, wind_speed, description
FROM placed ANTI JOIN stored_keys USING (name, country_key, ts, source, kind)
WHERE ts::DATE = day
QUALIFY row_number() OVER (PARTITION BY name, country, ts ORDER BY list_id, file_name) = 1

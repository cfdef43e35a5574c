-- One stage row per current answer and per list item. A document without items has one with no item_no.
WITH listed AS (
    SELECT * EXCLUDE (j, body), j IS NOT NULL AS is_object, strlen(body) AS body_bytes,
        if(kind = 'current', j, j->'city') AS place,
        if(kind = 'current', j->'sys', j->'city') AS region,
        if(kind = 'current', NULL, json_type(j->'list')) AS list_type,
        if(kind = 'current', [j], j->'$.list[*]') AS items
    FROM bodies
), spread AS (
    SELECT * EXCLUDE (items), unnest(if(len(items) > 0, items, [NULL])) AS item,
        unnest(range(len(items)))::INT AS item_no
    FROM listed
), typed AS (
    SELECT *,
        nullif(place->>'name', '') AS name,
        nullif(region->>'country', '') AS country,
        try_cast(place->>'$.coord.lat' AS DOUBLE) AS lat,
        try_cast(place->>'$.coord.lon' AS DOUBLE) AS lon,
        CASE WHEN json_type(item->'dt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(item->>'dt' AS DECIMAL(30, 6)) END AS seconds,
        CASE WHEN seconds >= -62135596800 AND seconds < 253402300800
            THEN make_timestamptz((seconds * 1000000)::BIGINT) END AS ts,
        try_cast(item->>'$.main.temp' AS DOUBLE) AS temp,
        try_cast(item->>'$.main.feels_like' AS DOUBLE) AS feels_like,
        try_cast(item->>'$.main.humidity' AS INT) AS humidity,
        try_cast(item->>'$.wind.speed' AS DOUBLE) AS wind_speed,
        nullif(item->>'$.weather[0].description', '') AS description,
        coalesce(list_type, 'NULL') IN ('ARRAY', 'NULL')
            AND list_has_all(['ARRAY', 'NULL'], [json_type(item, '$.weather')])
            AND list_has_all(['OBJECT', 'NULL'], [json_type(place), json_type(region), json_type(place, '$.coord'),
                json_type(item), json_type(item, '$.main'), json_type(item, '$.wind'), json_type(item, '$.weather[0]')])
            AND list_has_all(['VARCHAR', 'NULL'], [json_type(place, '$.name'), json_type(region, '$.country'),
                json_type(item, '$.weather[0].description')])
            AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], [json_type(place, '$.coord.lat'),
                json_type(place, '$.coord.lon'), json_type(item, '$.main.temp'), json_type(item, '$.main.feels_like'),
                json_type(item, '$.wind.speed')])
            AND CASE coalesce(json_type(item, '$.main.humidity'), 'NULL') WHEN 'NULL' THEN true
                WHEN 'BIGINT' THEN humidity IS NOT NULL WHEN 'UBIGINT' THEN humidity IS NOT NULL ELSE false END AS fits
    FROM spread
), judged AS (
    SELECT *, http_status IS NOT DISTINCT FROM 200 AND is_object AND bool_and(fits)
        OVER (PARTITION BY kind, doc_id) AS sound
    FROM typed
)
SELECT *, bool_and(sound) OVER (PARTITION BY kind, batch_id) AS batch_sound,
    round_even(epoch_us(ts) / 1e6, 0)::BIGINT AS dt,
    replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ts_text
FROM judged

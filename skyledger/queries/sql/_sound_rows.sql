-- A detail is cast from its JSON spelling, so that a quoted number gives null.
SELECT *,
    (epoch_us(ts) - epoch_us(fetched_at)) / 3.6e9 AS lead_hours,
    try_cast(regexp_extract((item->'$.main.pressure')::VARCHAR, '^-?\d+$') AS INT) AS pressure,
    try_cast(regexp_extract((item->'$.visibility')::VARCHAR, '^-?\d+$') AS INT) AS visibility,
    try_cast(regexp_extract((item->'$.clouds.all')::VARCHAR, '^-?\d+$') AS INT) AS cloud_cover,
    try_cast(regexp_extract((item->'$.wind.deg')::VARCHAR, '^-?\d+$') AS INT) AS wind_deg,
    try_cast(regexp_extract((place->'$.timezone')::VARCHAR, '^-?\d+$') AS INT) AS utc_offset,
    try_cast((item->'$.wind.gust')::VARCHAR AS DOUBLE) AS wind_gust,
    try_cast((item->'$.pop')::VARCHAR AS DOUBLE) AS pop,
    try_cast((item->if(kind = 'current', '$.rain.1h', '$.rain.3h'))::VARCHAR AS DOUBLE) AS rain_mm,
    CASE WHEN json_type(item, '$.weather[0].main') = 'VARCHAR' THEN nullif(item->>'$.weather[0].main', '') END AS main
FROM doc_rows WHERE sound

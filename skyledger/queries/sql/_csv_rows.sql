WITH split AS (
    SELECT file_path, record_no, len(regexp_extract_all(record_text, '"')) % 2 = 1 AS open_quote,
        [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(record_text || ',', '((?:[^",]|"[^"]*")*),', 1)] AS f
    FROM csv_records WHERE record_no <> 0
), typed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(text, '[-+.\deE]+') AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END FOR text IN f] AS n,
        f[1] AS name, f[2] AS country, n[3] AS lat, n[4] AS lon,
        CASE WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\dT[\d:.]+(Z|[-+][\d:]+)')
            THEN try_cast(f[5] AS TIMESTAMPTZ) END AS ts,
        n[6] AS temp, n[7] AS feels_like,
        CASE WHEN regexp_full_match(f[8], '[-+]?\d+') THEN try_cast(f[8] AS INT) END AS humidity,
        n[9] AS wind_speed, f[10] AS description
    FROM split
)
SELECT * EXCLUDE (f, n, open_quote),
    CASE WHEN open_quote OR len(f) <> 10 THEN NULL
        WHEN f[3] IS NOT NULL AND lat IS NULL THEN 'lat'
        WHEN f[4] IS NOT NULL AND lon IS NULL THEN 'lon'
        WHEN f[5] IS NOT NULL AND ts IS NULL THEN 'ts'
        WHEN f[6] IS NOT NULL AND temp IS NULL THEN 'temp'
        WHEN f[7] IS NOT NULL AND feels_like IS NULL THEN 'feels_like'
        WHEN f[8] IS NOT NULL AND humidity IS NULL THEN 'humidity'
        WHEN f[9] IS NOT NULL AND wind_speed IS NULL THEN 'wind_speed' END AS bad_column,
    CASE WHEN open_quote THEN 'open_quote' WHEN len(f) <> 10 THEN 'field_count'
        WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
FROM typed

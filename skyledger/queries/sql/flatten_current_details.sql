SELECT doc_id, location_id, name, country, ts, pressure, visibility, cloud_cover, wind_deg, wind_gust, rain_mm,
    nullif(array_to_string([text->>'$' FOR text IN json_extract(item, '$.weather[*].main')
        IF json_type(text) = 'VARCHAR' AND text::VARCHAR <> '""'], ','), '') AS conditions,
    (ts + to_seconds(utc_offset))::DATE AS local_date,
    nullif(try_cast((item->'$.sys.sunset')::VARCHAR AS BIGINT), 0)
        - nullif(try_cast((item->'$.sys.sunrise')::VARCHAR AS BIGINT), 0) AS daylight_seconds
FROM observed

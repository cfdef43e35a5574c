-- DuckDB prints an exponent below 0.0001, so this holds for coordinates that are zero or above that.
SELECT location_id, kind,
    format('https://weather.example/data/2.5/{}?lat={}&lon={}&units=metric&lang=en',
        if(kind = 'current', 'weather', 'forecast'), if(lat = 0, '0.0', lat::VARCHAR),
            if(lon = 0, '0.0', lon::VARCHAR)) AS url,
    name || '_' || kind || '.json' AS file_name, '20240630/' || file_name AS archive_path
FROM (SELECT *, unnest(['current', 'forecast']) AS kind FROM locations)
WHERE name IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180

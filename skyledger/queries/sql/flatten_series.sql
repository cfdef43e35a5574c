SELECT doc_id, item_no, name, country, lat, lon, ts, temp, feels_like, humidity, wind_speed, description
FROM sound_rows
WHERE kind = 'history' AND item_no IS NOT NULL AND (coalesce(name, country) IS NOT NULL OR coalesce(lat,
    lon) IS NOT NULL)

SELECT name, country, lat, lon, ts_text AS ts, temp, feels_like, humidity, wind_speed, description
FROM doc_rows
WHERE kind = 'history' AND batch_sound AND item_no IS NOT NULL
    AND (coalesce(name, country) IS NOT NULL OR coalesce(lat, lon) IS NOT NULL)

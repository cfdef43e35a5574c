SELECT name, country, lat, lon, ts_text AS ts, temp, feels_like, humidity, wind_speed, description
FROM doc_rows WHERE kind = 'current' AND batch_sound

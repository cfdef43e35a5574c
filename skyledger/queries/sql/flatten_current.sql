SELECT doc_id, name, country, lat, lon, ts, temp, feels_like, humidity, wind_speed, description FROM observed

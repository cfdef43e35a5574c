SELECT doc_id, country, lat, temp, wind_speed FROM observed

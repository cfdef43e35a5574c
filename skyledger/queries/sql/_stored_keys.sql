SELECT name, coalesce(country, '') AS country_key, ts, source, kind FROM weather_raw JOIN place_ids USING (city_id)
WHERE country IS DISTINCT FROM ''

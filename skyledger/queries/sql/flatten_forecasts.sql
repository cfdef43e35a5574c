SELECT doc_id, item_no, location_id, fetched_at, name, country, ts, lead_hours, temp, feels_like, humidity, wind_speed,
    description, pressure, cloud_cover, wind_deg, wind_gust, pop, rain_mm, utc_offset
FROM foreseen

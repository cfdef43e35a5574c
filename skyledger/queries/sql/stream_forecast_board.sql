SELECT location_id, ts, doc_id, fetched_at, temp, wind_speed, description, pop FROM foreseen WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, ts ORDER BY fetched_at DESC, doc_id DESC, item_no) = 1

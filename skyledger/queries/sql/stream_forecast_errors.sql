SELECT f.doc_id AS forecast_doc_id, f.item_no, o.doc_id AS current_doc_id, f.location_id, f.ts AS forecast_ts,
    f.temp AS forecast_temp, o.temp AS observed_temp, f.temp - o.temp AS temp_error
FROM foreseen f JOIN observed o ON f.location_id = o.location_id AND abs(epoch_us(o.ts) - epoch_us(f.ts)) <= 1800e6
WHERE f.fetched_at < o.ts AND f.temp BETWEEN -90 AND 60 AND o.temp BETWEEN -90 AND 60

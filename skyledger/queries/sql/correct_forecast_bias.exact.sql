SELECT f.doc_id, f.item_no, f.location_id, f.ts, f.temp AS forecast_temp, o.temp AS observed_temp
FROM foreseen f
LEFT JOIN observed o
    ON f.location_id = o.location_id AND abs(epoch_us(o.ts) - epoch_us(f.ts)) <= 1800e6 AND o.temp BETWEEN -90 AND 60
WHERE f.fetched_at >= '2024-06-28' AND f.ts IS NOT NULL AND f.temp BETWEEN -90 AND 60
QUALIFY row_number() OVER (PARTITION BY f.doc_id, f.item_no ORDER BY abs(epoch_us(o.ts) - epoch_us(f.ts)), o.doc_id) = 1

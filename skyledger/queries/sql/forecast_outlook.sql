WITH chosen AS (
    SELECT *, (ts + to_seconds(coalesce(utc_offset, 0)))::DATE AS local_date FROM foreseen WHERE ts IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, doc_id DESC) = 1
        AND item_no = min(item_no) OVER (PARTITION BY doc_id, ts)
)
SELECT location_id, local_date, doc_id, count(*)::INT AS item_count, min(temp) AS temp_min, max(temp) AS temp_max,
    max(wind_speed) AS wind_max, max(pop) AS pop_max, sum(coalesce(rain_mm, 0)) AS rain_mm,
    first(description ORDER BY votes DESC, ts) AS top_description
FROM (SELECT *, count(description) OVER (PARTITION BY doc_id, local_date, description) AS votes FROM chosen)
GROUP BY location_id, local_date, doc_id

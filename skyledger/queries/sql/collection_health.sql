SELECT list_id, kind, fetched_at::DATE AS fetch_date, count(*) AS requests, count(DISTINCT run_id) AS runs,
    count(*) FILTER (http_status IS NULL) AS timeouts, count(*) FILTER (http_status <> 200) AS http_errors,
    count(*) FILTER (http_status = 200 AND NOT sound) AS bad_bodies, median(age) AS median_age, max(age) AS max_age
FROM (
    SELECT *, CASE WHEN sound AND kind = 'current' THEN (epoch_us(fetched_at) - epoch_us(ts)) / 1e6 END AS age
    FROM doc_rows WHERE kind <> 'history' AND coalesce(item_no, 0) = 0
) LEFT JOIN locations USING (location_id)
GROUP BY ALL

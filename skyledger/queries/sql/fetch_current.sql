SELECT l.location_id, 'current' AS kind, http_status, strlen(body) AS body_bytes
FROM locations l LEFT JOIN current_docs d ON l.location_id = d.location_id AND fetched_at::DATE = '2024-06-30'
QUALIFY row_number() OVER (PARTITION BY l.location_id ORDER BY doc_id DESC) = 1

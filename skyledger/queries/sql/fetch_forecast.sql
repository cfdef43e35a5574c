SELECT location_id, 'forecast' AS kind, http_status, strlen(body) AS body_bytes
FROM locations JOIN forecast_docs USING (location_id) WHERE fetched_at::DATE = '2024-06-30'
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY doc_id DESC) = 1

SELECT strftime(fetched_at, '%Y%m%d') AS folder, kind, location_id, doc_id, fetched_at, strlen(body) AS body_bytes,
    count(*) OVER (PARTITION BY folder, kind, location_id) - 1 AS replaced,
    fetched_at = max(fetched_at) OVER (PARTITION BY kind, location_id) AS is_latest
FROM bodies WHERE kind <> 'history' AND http_status = 200 AND j IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder, kind, location_id ORDER BY fetched_at DESC, doc_id DESC) = 1

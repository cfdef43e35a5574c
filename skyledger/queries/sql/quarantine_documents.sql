SELECT DISTINCT kind, doc_id,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed' WHEN NOT is_object THEN 'not_object'
        WHEN NOT sound THEN 'wrong_type' WHEN item_no IS NULL THEN 'no_items' WHEN name IS NULL THEN 'nameless'
        WHEN ts IS NULL THEN 'no_time' END AS reason,
    body_bytes
FROM doc_rows WHERE reason IS NOT NULL

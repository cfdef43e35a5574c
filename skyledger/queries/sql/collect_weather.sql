WITH recorded AS (
    SELECT * FROM bodies WHERE fetched_at::DATE = '2024-06-30'
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY kind, location_id)
), landed AS (
    SELECT list_id, name || '_' || kind || '.json' AS file_name, kind, location_id, strlen(body) AS body_bytes
    FROM (SELECT *, unnest(['current', 'forecast']) AS kind FROM locations) LEFT JOIN recorded USING (location_id, kind)
    WHERE kind = 'current' OR doc_id IS NOT NULL
    QUALIFY bool_and(name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND j IS NOT NULL
        AND http_status IS NOT DISTINCT FROM 200) OVER (PARTITION BY list_id)
)
SELECT * FROM landed QUALIFY location_id = max(location_id) OVER (PARTITION BY list_id, file_name)

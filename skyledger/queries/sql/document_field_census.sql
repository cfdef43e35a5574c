WITH RECURSIVE visited AS (
    SELECT kind, doc_id, fetched_at, NULL::VARCHAR AS json_path, j AS value
    FROM bodies WHERE kind <> 'history' AND http_status = 200 AND j IS NOT NULL
    UNION ALL
    SELECT kind, doc_id, fetched_at, if(key IS NULL, json_path || '[]', concat_ws('.', json_path, key)), member
    FROM (
        SELECT kind, doc_id, fetched_at, json_path, unnest(json_keys(value)) AS key,
            unnest(if(json_type(value) = 'ARRAY', value->'$[*]', value->'$.*')) AS member
        FROM visited
    )
)
SELECT kind, json_path,
    CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        ELSE lower(coalesce(json_type(value), 'NULL')) END AS json_type,
    count(*) AS occurrences, count(DISTINCT doc_id) AS documents, min(fetched_at) AS first_seen,
        max(fetched_at) AS last_seen
FROM visited WHERE json_path IS NOT NULL GROUP BY ALL

WITH moves AS (
    SELECT name, country, lat, lon, fetched_at, doc_id,
        lat IS DISTINCT FROM lag(lat) OVER w OR lon IS DISTINCT FROM lag(lon) OVER w AS moved
    FROM observed WHERE name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    WINDOW w AS (PARTITION BY name, country ORDER BY fetched_at, doc_id)
), numbered AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY name, country ORDER BY fetched_at, doc_id))::INT AS version_no
    FROM moves
)
SELECT name, country, version_no, lat, lon, count(*) AS documents, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY name, country ORDER BY version_no) AS valid_to
FROM numbered GROUP BY name, country, version_no, lat, lon

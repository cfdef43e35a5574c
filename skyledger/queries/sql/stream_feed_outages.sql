WITH failed AS (
    SELECT *, if(fetched_at - lag(fetched_at) OVER (PARTITION BY location_id ORDER BY fetched_at) <= INTERVAL 25 HOURS,
        0, 1) AS starts
    FROM (SELECT DISTINCT * FROM current_docs WHERE http_status IS DISTINCT FROM 200)
)
SELECT location_id, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure, count(*) AS failures,
    count(*) FILTER (http_status IS NULL) AS timeouts
FROM (SELECT *, sum(starts) OVER (PARTITION BY location_id ORDER BY fetched_at) AS outage FROM failed)
GROUP BY location_id, outage

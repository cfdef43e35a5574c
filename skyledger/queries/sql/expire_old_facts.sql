SELECT city_id, kind, count(*) FILTER (NOT expired) AS live_facts, count(*) FILTER (expired) AS archived_facts,
    min(ts) FILTER (NOT expired) AS oldest_live_ts, max(ts) FILTER (expired) AS newest_archived_ts
FROM (
    SELECT *, ts < '2024-05-15' AND row_number() OVER (PARTITION BY city_id, kind ORDER BY ts DESC,
        id DESC) > 1 AS expired
    FROM weather_raw
) GROUP BY ALL

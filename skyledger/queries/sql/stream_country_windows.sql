SELECT country, time_bucket(INTERVAL 6 HOURS, ts) AS window_start, count(*) AS observations, min(temp) AS temp_min,
    max(temp) AS temp_max, avg(temp) AS temp_mean
FROM (
    SELECT * FROM observed WHERE name IS NOT NULL AND ts IS NOT NULL AND temp BETWEEN -90 AND 60
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY name, country, ts)
) GROUP BY ALL

WITH kept AS (
    SELECT * FROM foreseen WHERE ts IS NOT NULL AND temp IS NOT NULL
    QUALIFY item_no = min(item_no) OVER (PARTITION BY doc_id, ts)
), compared AS (
    SELECT *, row_number() OVER w AS issue, abs(temp - lag(temp) OVER w) AS change,
        description IS DISTINCT FROM lag(description) OVER w AS reworded
    FROM kept WINDOW w AS (PARTITION BY location_id, ts ORDER BY fetched_at, doc_id)
)
SELECT location_id, ts, count(*) AS issues, arg_min(temp, issue) AS first_temp, arg_max(temp, issue) AS last_temp,
    max(change) AS largest_change, count(*) FILTER (reworded AND issue > 1) AS description_changes
FROM compared GROUP BY location_id, ts HAVING count(*) > 1

WITH marked AS (
    SELECT s.*, city_id, s.name IS NOT NULL AS is_named,
        count(DISTINCT (lat, lon)) OVER (PARTITION BY batch_id, s.name, s.country) AS positions
    FROM staged s LEFT JOIN place_ids p ON s.name = p.name AND s.country IS NOT DISTINCT FROM p.country
)
SELECT batch_id, count(*) AS row_count, count(*) FILTER (NOT is_named) AS nameless_rows,
    count(*) FILTER (is_named AND ts IS NULL) AS missing_ts_rows,
    count(ts) FILTER (is_named) - count(DISTINCT (name, country, ts)) FILTER (is_named
        AND ts IS NOT NULL) AS repeated_rows,
    count(DISTINCT (name, country)) FILTER (is_named) AS places,
    count(DISTINCT (name, country)) FILTER (is_named AND city_id IS NULL) AS new_places,
    count(DISTINCT (name, country)) FILTER (is_named AND positions > 1) AS conflicting_places,
    conflicting_places = 0 AS daily_ok, conflicting_places = 0 AND missing_ts_rows = 0 AS history_ok
FROM marked GROUP BY batch_id

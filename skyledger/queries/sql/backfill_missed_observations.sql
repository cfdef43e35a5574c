WITH kept AS (
    SELECT city_id, ts, arg_min(fetched_at, doc_id) AS fetched_at
    FROM observed o JOIN place_ids p ON o.name = p.name AND o.country IS NOT DISTINCT FROM p.country
    WHERE ts IS NOT NULL GROUP BY ALL
), live AS (
    SELECT DISTINCT city_id, ts, true AS is_stored FROM measured WHERE source = 'openweather'
)
SELECT city_id, ts::DATE AS obs_date, count(*) AS on_file, count(is_stored) AS already_stored,
    count(*) - count(is_stored) AS added,
    count(*) FILTER (is_stored IS NULL AND fetched_at::DATE <> ts::DATE) AS added_off_day
FROM kept LEFT JOIN live USING (city_id, ts) GROUP BY ALL

WITH fates AS (
    SELECT *, CASE WHEN NOT sound THEN 'broken' WHEN name IS NULL THEN 'nameless'
        WHEN ts::DATE IS DISTINCT FROM fetched_at::DATE THEN 'off_day' ELSE 'timely' END AS fate
    FROM doc_rows WHERE kind = 'current'
), marked AS (
    SELECT *, doc_id > min(doc_id) OVER (PARTITION BY run_id, fate, name, country, ts) AS is_repeat,
        sound AND name IS NOT NULL
            AND count(DISTINCT (lat, lon)) OVER (PARTITION BY run_id, sound, name, country) > 1 AS conflicts
    FROM fates
)
SELECT run_id, min(fetched_at) AS started_at, count(*) AS documents, count(*) FILTER (fate = 'broken') AS broken,
    count(*) FILTER (fate = 'nameless') AS nameless, count(*) FILTER (fate = 'off_day') AS off_day,
    count(*) FILTER (fate = 'timely' AND is_repeat) AS repeated,
    count(*) FILTER (fate = 'timely' AND NOT is_repeat) AS loadable,
    count(DISTINCT (name, country)) FILTER (conflicts) AS conflicting_places,
    CASE WHEN broken > 0 THEN 'broken' WHEN conflicting_places > 0 THEN 'conflict' ELSE 'accepted' END AS verdict
FROM marked GROUP BY run_id

WITH offered AS (
    SELECT *, coalesce(fetched_at::DATE, DATE '0001-01-01') AS run_date,
        count(DISTINCT (lat, lon)) FILTER (item_no IS NOT NULL)
            OVER (PARTITION BY run_date, batch_id, name, country) AS positions
    FROM doc_rows WHERE kind = 'history' OR kind = 'current' AND fetched_at::DATE IN ('2024-06-29', '2024-06-30')
), taken AS (
    SELECT *, CASE WHEN kind = 'history' OR ts::DATE = run_date THEN ts END AS fact_ts FROM offered
    QUALIFY bool_and(sound AND (name IS NULL OR item_no IS NULL OR positions = 1
        AND (ts IS NOT NULL OR kind = 'current')))
        OVER (PARTITION BY run_date, batch_id)
)
SELECT name, country, last(lat ORDER BY run_date, batch_id) AS lat, last(lon ORDER BY run_date, batch_id) AS lon,
    count(DISTINCT fact_ts) FILTER (kind = 'history') AS bootstrap_facts,
    count(DISTINCT fact_ts) FILTER (kind = 'current') AS current_facts, max(fact_ts) AS last_ts
FROM taken WHERE name IS NOT NULL AND item_no IS NOT NULL GROUP BY name, country

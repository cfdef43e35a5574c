WITH missing AS (
    SELECT city_id, obs_date, obs_date - (row_number() OVER (PARTITION BY city_id ORDER BY obs_date))::INT AS gap
    FROM (SELECT city_id, DATE '2024-05-01' + unnest(range(57))::INT AS obs_date FROM cities)
    ANTI JOIN measured USING (city_id, obs_date)
)
SELECT city_id, min(obs_date) AS gap_start, max(obs_date) AS gap_end, count(*)::INT AS gap_days,
    CASE WHEN gap_days = 57 THEN 'whole' WHEN gap_start = '2024-05-01' THEN 'leading'
        WHEN gap_end = '2024-06-26' THEN 'trailing' ELSE 'inner' END AS gap_type
FROM missing GROUP BY city_id, gap

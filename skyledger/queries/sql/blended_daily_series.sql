WITH kept AS (
    SELECT *, CASE WHEN kind = 'current' THEN 'observed'
        WHEN source = 'bootstrap' THEN 'history' ELSE 'forecast' END AS basis
    FROM flat_facts WHERE city_id IS NOT NULL AND temp BETWEEN -90 AND 60 AND kind IN ('current', 'forecast')
    QUALIFY id = min(id) OVER (PARTITION BY city_id, ts, basis)
)
SELECT city_id, obs_date, basis, count(*) AS facts, min(temp) AS temp_min, max(temp) AS temp_max,
    avg(temp) AS temp_mean,
    (sum(count(*)) OVER (PARTITION BY city_id, obs_date) - count(*))::BIGINT AS overruled_facts
FROM kept GROUP BY city_id, obs_date, basis
QUALIFY basis = max(basis) OVER (PARTITION BY city_id, obs_date)

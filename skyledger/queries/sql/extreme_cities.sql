WITH entries AS (
    SELECT city_id, obs_date, 'hottest' AS extreme, max(t.temp) AS temp, first(ts ORDER BY t.temp DESC, ts) AS ts
    FROM temps t GROUP BY city_id, obs_date
    UNION ALL
    SELECT city_id, obs_date, 'coldest', min(temp), first(ts ORDER BY temp, ts) FROM temps GROUP BY city_id, obs_date
)
SELECT country, obs_date, extreme,
    (row_number() OVER (PARTITION BY country, obs_date, extreme
        ORDER BY if(extreme = 'hottest', -temp, temp), city_id))::INT AS city_rank,
    city_id, name, temp, ts
FROM entries JOIN cities USING (city_id) QUALIFY city_rank <= 3

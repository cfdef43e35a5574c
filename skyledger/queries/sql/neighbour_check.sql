WITH at_run AS (
    SELECT city_id, obs_date, avg(temp) AS run_temp FROM temps
    WHERE ts::TIMESTAMP::TIME >= '05:30:00' AND ts::TIMESTAMP::TIME < '06:30:00' GROUP BY ALL
)
SELECT a.city_id, a.obs_date, a.run_temp, median(b.run_temp) AS neighbour_median, count(*) AS neighbours
FROM at_run a
JOIN distances d ON d.from_id = a.city_id AND d.city_id <> a.city_id AND metres <= 30000
JOIN at_run b ON b.city_id = d.city_id AND b.obs_date = a.obs_date
GROUP BY a.city_id, a.obs_date, a.run_temp
HAVING count(*) >= 3 AND round(abs(a.run_temp - neighbour_median), 6) > 5

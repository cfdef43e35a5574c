-- Brute force. Which of several equally distant cities is named is left open.
WITH weeks AS (
    SELECT city_id, (obs_date - DATE '2024-05-01') // 7 AS week, avg(temp) AS mean
    FROM temps WHERE obs_date - DATE '2024-05-01' BETWEEN 0 AND 55 GROUP BY ALL
), profiles AS (
    SELECT city_id, list(mean ORDER BY week) AS profile FROM weeks GROUP BY city_id HAVING count(*) = 8
), pairs AS (
    SELECT a.city_id, list_distance(a.profile, b.profile) AS distance
    FROM profiles a JOIN profiles b ON a.city_id <> b.city_id
)
SELECT city_id, (row_number() OVER (PARTITION BY city_id ORDER BY distance))::INT AS similar_rank, distance
FROM pairs QUALIFY similar_rank <= 5

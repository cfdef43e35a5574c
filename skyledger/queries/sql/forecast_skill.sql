WITH paired AS (
    SELECT f.country, (floor(lead_hours / 12) * 12)::INT AS lead, f.temp - t.temp AS error
    FROM foreseen f
    JOIN place_ids p ON f.name = p.name AND f.country IS NOT DISTINCT FROM p.country
    JOIN temps t ON t.city_id = p.city_id AND abs(epoch_us(t.ts) - epoch_us(f.ts)) <= 1800e6
    WHERE f.temp IS NOT NULL AND f.ts > fetched_at
    QUALIFY row_number() OVER (PARTITION BY doc_id, item_no ORDER BY abs(epoch_us(t.ts) - epoch_us(f.ts)), t.id) = 1
)
SELECT country, lead AS lead_hours, count(*) AS pairs, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM paired GROUP BY ALL

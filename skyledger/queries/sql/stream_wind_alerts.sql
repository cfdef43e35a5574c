-- Steps through each location's readings one by one.
WITH RECURSIVE used AS MATERIALIZED (
    SELECT location_id, ts, wind_speed, row_number() OVER (PARTITION BY location_id ORDER BY ts) AS step
    FROM (
        SELECT * FROM observed WHERE ts IS NOT NULL AND wind_speed BETWEEN 0 AND 115
        QUALIFY (ts > max(ts) OVER (PARTITION BY location_id ORDER BY doc_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE
    )
), walk AS (
    SELECT DISTINCT location_id, 0::BIGINT AS step, NULL::TIMESTAMPTZ AS was_open, NULL::TIMESTAMPTZ AS is_open
    FROM used
    UNION ALL
    SELECT u.location_id, u.step, is_open,
        CASE WHEN wind_speed >= 10.8 THEN coalesce(is_open, ts) WHEN wind_speed >= 8 THEN is_open END
    FROM walk w JOIN used u ON u.location_id = w.location_id AND u.step = w.step + 1
)
SELECT location_id, coalesce(is_open, was_open) AS opened_at, max(ts) FILTER (is_open IS NULL) AS closed_at,
    count(is_open) AS observations, max(wind_speed) AS peak_speed
FROM walk JOIN used USING (location_id, step) WHERE opened_at IS NOT NULL GROUP BY location_id, opened_at

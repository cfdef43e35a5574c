WITH dated AS (
    SELECT *, (ts AT TIME ZONE 'Asia/Seoul')::DATE AS report_date,
        count(description) OVER (PARTITION BY city_id, report_date, description) AS votes
    FROM measured JOIN cities USING (city_id)
)
SELECT city_id, report_date, unnest(['en', 'ko']) AS lang, name, count(*) AS observations,
    min(temp) FILTER (temp BETWEEN -90 AND 60) AS temp_min, max(temp) FILTER (temp BETWEEN -90 AND 60) AS temp_max,
    avg(temp) FILTER (temp BETWEEN -90 AND 60) AS temp_mean,
    avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS humidity_mean,
    max(wind_speed) FILTER (wind_speed BETWEEN 0 AND 115) AS wind_max,
    first(description ORDER BY votes DESC, description) AS top_description
FROM dated GROUP BY city_id, report_date, name

SELECT DISTINCT city_id, obs_date AS report_date, unnest(['en', 'ko']) AS lang FROM measured JOIN cities USING (city_id)

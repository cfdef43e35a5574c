SELECT report_id, lang
FROM report_targets r
SEMI JOIN cities USING (city_id)
SEMI JOIN measured m ON m.city_id = r.city_id AND m.obs_date = r.report_date
WHERE lang IN ('en', 'ko') AND report_text <> '' AND report_date >= '2024-06-15'

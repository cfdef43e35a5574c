SELECT lang, model_name, count(DISTINCT report_id) AS reports
FROM report_candidates JOIN report_targets USING (report_id) GROUP BY ALL

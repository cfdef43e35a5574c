-- Every document once. `j` is its body if that is a JSON object.
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS j
FROM (
    SELECT DISTINCT 'current' AS kind, *, run_id AS batch_id FROM current_docs
    UNION ALL BY NAME SELECT DISTINCT 'forecast' AS kind, *, run_id AS batch_id FROM forecast_docs
    UNION ALL BY NAME SELECT 'history' AS kind, *, 200 AS http_status FROM history_docs
)

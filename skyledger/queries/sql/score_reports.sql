WITH pairs AS (
    SELECT DISTINCT * FROM report_candidates JOIN report_targets USING (report_id)
), texts AS (
    SELECT candidate_id, unnest([true, false]) AS is_candidate,
        regexp_extract_all(unnest([candidate_text, report_text]), '[\p{L}\p{Nd}]+') AS words
    FROM pairs
), grams AS (
    SELECT candidate_id, is_candidate, 1 AS n, lower(unnest(words)) AS gram FROM texts
    UNION ALL
    SELECT candidate_id, is_candidate, 2, lower(unnest(words)) || ' ' || lower(unnest(words[2:])) FROM texts
), counts AS (
    SELECT candidate_id, n, gram, count(*) FILTER (is_candidate) AS c, count(*) FILTER (NOT is_candidate) AS t
    FROM grams WHERE gram IS NOT NULL GROUP BY ALL
), scores AS (
    SELECT candidate_id, n, sum(least(c, t)) / nullif(sum(c), 0) AS p, sum(least(c, t)) / nullif(sum(t), 0) AS r,
        2 * p * r / nullif(p + r, 0) AS f
    FROM counts GROUP BY candidate_id, n
)
SELECT candidate_id, report_id, model_name,
    coalesce(max(p) FILTER (n = 1), 0) AS rouge1_precision, coalesce(max(r) FILTER (n = 1), 0) AS rouge1_recall,
    coalesce(max(f) FILTER (n = 1), 0) AS rouge1_f1,
    coalesce(max(p) FILTER (n = 2), 0) AS rouge2_precision, coalesce(max(r) FILTER (n = 2), 0) AS rouge2_recall,
    coalesce(max(f) FILTER (n = 2), 0) AS rouge2_f1
FROM pairs LEFT JOIN scores USING (candidate_id) GROUP BY ALL

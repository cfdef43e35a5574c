SELECT doc_id, main AS reported_group FROM observed
WHERE temp IS NOT NULL AND humidity IS NOT NULL AND (main IS NULL OR fetched_at >= '2024-06-29')

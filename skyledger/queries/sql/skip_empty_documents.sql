SELECT doc_id, count(*)::INT AS items
FROM sound_rows
WHERE kind = 'history' AND item_no IS NOT NULL AND (coalesce(name, country) IS NOT NULL OR coalesce(lat,
    lon) IS NOT NULL)
GROUP BY doc_id

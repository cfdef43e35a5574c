SELECT doc_id, ts FROM observed

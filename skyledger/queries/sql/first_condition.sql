SELECT doc_id, description FROM observed

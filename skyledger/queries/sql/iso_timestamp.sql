SELECT row_id, ts_text, ts FROM staged

SELECT row_id, ts_text, dt FROM staged

SELECT row_id, dt FROM staged

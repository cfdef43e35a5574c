SELECT row_id, name, country, ts FROM staged WHERE ts::DATE = '2024-06-30'

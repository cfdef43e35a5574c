SELECT row_id, name, country FROM staged WHERE name IS NOT NULL

SELECT row_id FROM staged WHERE name IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND description IS NOT NULL

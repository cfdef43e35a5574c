SELECT * FROM flat_facts WHERE kind = 'current' AND city_id IS NOT NULL

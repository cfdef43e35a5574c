SELECT row_id, city_id FROM staged s JOIN place_ids p ON s.name = p.name AND s.country IS NOT DISTINCT FROM p.country

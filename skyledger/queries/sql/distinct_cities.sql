SELECT DISTINCT name, country, lat, lon FROM staged WHERE name IS NOT NULL

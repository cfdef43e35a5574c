SELECT name, country, min(city_id) AS city_id FROM cities GROUP BY ALL

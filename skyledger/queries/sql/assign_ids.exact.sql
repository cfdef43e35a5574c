SELECT name, country FROM staged WHERE name IS NOT NULL EXCEPT SELECT name, country FROM cities

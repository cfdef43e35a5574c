SELECT 'cities' AS table_name, city_id AS row_id, 'repeated_place' AS rule_name FROM cities
QUALIFY city_id > min(city_id) OVER (PARTITION BY name, country)
UNION ALL SELECT 'cities', city_id, 'bad_coordinates' FROM cities ANTI JOIN located_cities USING (city_id)
UNION ALL SELECT 'weather_raw', id, 'no_city' FROM weather_raw ANTI JOIN cities USING (city_id)
UNION ALL SELECT 'weather_raw', id, 'repeated_fact' FROM weather_raw
QUALIFY id > min(id) OVER (PARTITION BY city_id, ts, source, kind)
UNION ALL SELECT 'weather_raw', id, 'unknown_kind' FROM weather_raw WHERE kind NOT IN ('current', 'forecast')
UNION ALL SELECT 'weather_raw', id, 'dt_mismatch' FROM weather_raw
WHERE payload.dt IS DISTINCT FROM round_even(epoch_us(ts) / 1e6, 0)

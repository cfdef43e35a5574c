SELECT row_id, name, country, ts, 'openweather' AS source, 'current' AS kind FROM staged

SELECT if(count(*) = 0, 'bootstrap', 'daily') AS mode, count(*) AS facts FROM weather_raw

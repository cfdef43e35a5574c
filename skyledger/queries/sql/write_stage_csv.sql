-- A number that is not finite is a bad value in a CSV file, and reads as null.
SELECT name, country, if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon, ts,
    if(isfinite(temp), temp, NULL) AS temp, if(isfinite(feels_like), feels_like, NULL) AS feels_like, humidity,
    if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed, description
FROM staged

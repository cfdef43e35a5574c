SELECT row_id, dt, temp, feels_like, humidity, wind_speed, description FROM staged

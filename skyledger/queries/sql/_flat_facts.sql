SELECT id, city_id, ts, ts::DATE AS obs_date, source, kind, payload.dt AS dt, payload.main.temp AS temp,
    payload.main.feels_like AS feels_like, payload.main.humidity AS humidity, payload.wind.speed AS wind_speed,
    payload.weather[1].description AS description
FROM weather_raw

SELECT id, feels_like FROM flat_facts
WHERE kind = 'current' AND temp BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100 AND wind_speed BETWEEN 0 AND 115
    AND (feels_like BETWEEN -120 AND 90 AND ts < '2024-06-15') IS NOT TRUE

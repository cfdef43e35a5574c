SELECT * FROM measured WHERE temp BETWEEN -90 AND 60

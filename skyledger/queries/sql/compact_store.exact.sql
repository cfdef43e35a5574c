SELECT flat_facts.*, len(payload.weather)::INT AS weather_count FROM flat_facts JOIN weather_raw USING (id)

SELECT * REPLACE (nullif(name, '') AS name, nullif(country, '') AS country, nullif(description, '') AS description),
    round_even(epoch_us(ts) / 1e6, 0)::BIGINT AS dt,
    replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ts_text
FROM stage_rows

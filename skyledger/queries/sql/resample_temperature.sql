WITH kept AS (
    SELECT city_id, ts, arg_min(temp, id) AS temp FROM temps GROUP BY city_id, ts
), grid AS (
    SELECT DISTINCT city_id, ts::DATE::TIMESTAMPTZ + to_hours(3 * unnest(range(24))) AS grid_ts FROM kept
)
SELECT g.city_id, grid_ts,
    if(a.ts = b.ts, a.temp,
        b.temp + (a.temp - b.temp) * (epoch_us(grid_ts) - epoch_us(b.ts)) / (epoch_us(a.ts) - epoch_us(b.ts))) AS temp,
    b.ts AS before_ts, a.ts AS after_ts
FROM grid g
ASOF JOIN kept b ON g.city_id = b.city_id AND grid_ts >= b.ts
ASOF JOIN kept a ON g.city_id = a.city_id AND grid_ts <= a.ts
WHERE a.ts - b.ts <= INTERVAL 25 HOURS

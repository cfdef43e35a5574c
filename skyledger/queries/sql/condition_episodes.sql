WITH kept AS (
    SELECT city_id, ts, lower(trim(description, ' ')) AS sky FROM measured WHERE sky <> ''
    QUALIFY id = min(id) OVER (PARTITION BY city_id, ts)
), marked AS (
    SELECT *, if(sky = lag(sky) OVER w AND ts - lag(ts) OVER w <= INTERVAL 30 HOURS, 0, 1) AS starts,
        if(lead(ts) OVER w - ts <= INTERVAL 30 HOURS, lead(sky) OVER w, NULL) AS following_sky
    FROM kept WINDOW w AS (PARTITION BY city_id ORDER BY ts)
)
SELECT city_id, min(ts) AS first_ts, max(ts) AS last_ts, sky, count(*) AS observations,
    last(following_sky ORDER BY ts) AS next_sky
FROM (SELECT *, sum(starts) OVER (PARTITION BY city_id ORDER BY ts) AS episode FROM marked)
GROUP BY city_id, episode, sky

WITH verified AS (
    SELECT f.doc_id, f.item_no, f.lead_hours, f.pop, max(o.main IN ('Rain', 'Drizzle', 'Thunderstorm',
        'Snow'))::INT AS outcome
    FROM foreseen f JOIN observed o ON f.location_id = o.location_id AND abs(epoch_us(o.ts) - epoch_us(f.ts)) <= 1800e6
    WHERE f.ts > f.fetched_at AND f.pop BETWEEN 0 AND 1 AND o.main IS NOT NULL GROUP BY ALL
)
SELECT floor(lead_hours / 24)::INT AS lead_day, least(floor(round(10 * pop, 6)), 9)::INT AS pop_bin,
    count(*) AS forecasts,
    avg(pop) AS pop_mean, avg(outcome) AS wet_share, avg(pow(pop - outcome, 2)) AS brier
FROM verified GROUP BY ALL

WITH sets AS (
    SELECT doc_id, name, country, list_sort(list(DISTINCT (ts, temp, feels_like, humidity, wind_speed,
        description))) AS series
    FROM sound_rows WHERE kind = 'history' AND name IS NOT NULL AND ts IS NOT NULL GROUP BY doc_id, name, country
)
SELECT doc_id, name, country, min(doc_id) OVER (PARTITION BY series) AS group_doc_id,
    count(DISTINCT (name, country)) OVER (PARTITION BY series) AS group_places, len(series) AS series_size
FROM sets QUALIFY group_places > 1

-- The named rows of the batches that a load takes, with the coordinates that their place ends with.
WITH checked AS (
    SELECT *, count(DISTINCT (lat, lon)) OVER (PARTITION BY kind, batch_id, name, country) AS positions
    FROM doc_rows WHERE batch_sound AND name IS NOT NULL AND item_no IS NOT NULL
), taken AS (
    SELECT * FROM checked
    QUALIFY bool_and(positions = 1 AND (ts IS NOT NULL OR kind = 'current')) OVER (PARTITION BY kind, batch_id)
)
SELECT * REPLACE (first_value(lat) OVER newest AS lat, first_value(lon) OVER newest AS lon)
FROM taken WINDOW newest AS (PARTITION BY kind, name, country ORDER BY batch_id DESC)

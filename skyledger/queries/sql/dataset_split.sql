SELECT row_id, CASE WHEN draw < 0.8 THEN 'train' WHEN draw < 0.9 THEN 'val' ELSE 'test' END AS split
FROM (SELECT *, ('0x' || md5(concat_ws('|', 42, name, coalesce(country, ''), ts::DATE))[:8])::BIGINT / 2 ** 32 AS draw
    FROM staged)
WHERE name IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND description IS NOT NULL

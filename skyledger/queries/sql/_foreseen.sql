SELECT * FROM sound_rows WHERE kind = 'forecast' AND item_no IS NOT NULL

SELECT * FROM sound_rows WHERE kind = 'current'

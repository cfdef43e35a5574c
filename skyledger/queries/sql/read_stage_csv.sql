SELECT * EXCLUDE (reason, bad_column) FROM csv_rows QUALIFY count(reason) OVER (PARTITION BY file_path) = 0

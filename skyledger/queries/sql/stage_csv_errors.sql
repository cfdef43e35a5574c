SELECT file_path, record_no, reason, bad_column, count(*) OVER (PARTITION BY file_path) AS file_records
FROM csv_rows QUALIFY reason IS NOT NULL

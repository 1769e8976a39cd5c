SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY year DESC, file_name) AS queue_pos
FROM expected_files
ANTI JOIN file_rows USING (dataset, file_name)
ANTI JOIN (SELECT * FROM ingest_log WHERE n_rows IS NOT NULL) USING (dataset, file_name)

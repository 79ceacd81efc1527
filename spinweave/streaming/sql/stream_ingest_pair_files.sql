-- uses: audit_csv_files, ingest_pair_files
SELECT file_name, replace(split_part(file_name, '/', -1), '.csv', '') AS split, n_accepted,
       n_lines - n_blank - n_accepted AS n_rejected,
       (SELECT count(*) FROM ingest_pair_files p WHERE p.file_name = f.file_name) AS n_current
FROM audit_csv_files f
WHERE split_part(file_name, '/', -1) IN ('train.csv', 'test.csv')

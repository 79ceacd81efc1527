-- uses: checked_lines
SELECT file_name, header_ok,
       count(*) FILTER (status <> 'header') AS n_lines,
       count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'bad_header') AS n_bad_header,
       count(*) FILTER (status = 'bad_width') AS n_bad_width,
       count(*) FILTER (status = 'bad_number') AS n_bad_number,
       count(*) FILTER (status = 'missing_key') AS n_missing_key,
       count(*) FILTER (status = 'accepted') AS n_accepted
FROM checked_lines
GROUP BY ALL

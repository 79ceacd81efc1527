WITH lines AS (
    SELECT *, split_part(file_name, '/', -1) AS kind,
           regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS text,
           if(regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*'),
              [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
              NULL) AS fields
    FROM csv_lines
)
SELECT l.*, h.fields AS header
FROM lines l LEFT JOIN lines h ON h.file_name = l.file_name AND h.line_no = 1

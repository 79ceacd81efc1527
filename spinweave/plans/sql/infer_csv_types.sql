-- uses: split_lines
WITH declared AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS column_name
    FROM split_lines
    WHERE line_no = 1
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS field
    FROM split_lines
    WHERE line_no <> 1 AND text <> '' AND len(fields) = len(header)
)
SELECT file_name, position, column_name,
       CASE WHEN bool_and(regexp_full_match(field, '[+-]?\d+')
                          AND try_cast(field AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?'))
                THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (field <> '') AS n_values, count(*) FILTER (field = '') AS n_empty
FROM declared LEFT JOIN cells USING (file_name, position)
GROUP BY ALL

-- uses: numeric_cells
SELECT split, column_name, count(value) AS n_values, count(*) - count(value) AS n_missing,
       min(value) AS min_value, max(value) AS max_value
FROM numeric_cells
WHERE column_name <> 'id'
GROUP BY ALL

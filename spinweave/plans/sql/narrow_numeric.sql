-- uses: pair_features, numeric_cells
WITH ranges AS (
    SELECT split, column_name, min(value) AS min_value, max(value) AS max_value
    FROM pair_features UNPIVOT (value FOR column_name IN (
        id, atom_index_0, atom_index_1, molecule_couples, atom_0_couples_count, atom_1_couples_count
    ))
    GROUP BY ALL
)
SELECT split, column_name, if(min_value IS NULL, 'double', 'bigint') AS from_type,
       CASE WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
            ELSE from_type END AS to_type,
       min_value, max_value
FROM (SELECT DISTINCT split, column_name FROM numeric_cells)
LEFT JOIN ranges USING (split, column_name)

WITH cells AS (
    SELECT 'train_pairs' AS table_name,
           unnest(r) AS cell, generate_subscripts(r, 1) AS no
    FROM (SELECT [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))] AS r
          FROM train_pairs)
    UNION ALL
    SELECT 'test_pairs' AS table_name,
           unnest(r) AS cell, generate_subscripts(r, 1) AS no
    FROM (SELECT [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))] AS r
          FROM test_pairs)
    UNION ALL
    SELECT 'structures' AS table_name,
           unnest(r) AS cell, generate_subscripts(r, 1) AS no
    FROM (SELECT [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))] AS r
          FROM structures)
    UNION ALL
    SELECT 'scalar_coupling_contributions' AS table_name,
           unnest(r) AS cell, generate_subscripts(r, 1) AS no
    FROM (SELECT [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))] AS r
          FROM scalar_coupling_contributions)
    UNION ALL
    SELECT 'sample_submission' AS table_name,
           unnest(r) AS cell, generate_subscripts(r, 1) AS no
    FROM (SELECT [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))] AS r
          FROM sample_submission)
    UNION ALL
    SELECT 'mulliken_charges' AS table_name,
           unnest(r) AS cell, generate_subscripts(r, 1) AS no
    FROM (SELECT [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))] AS r
          FROM mulliken_charges)
    UNION ALL
    SELECT 'magnetic_shielding_tensors' AS table_name,
           unnest(r) AS cell, generate_subscripts(r, 1) AS no
    FROM (SELECT [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))] AS r
          FROM magnetic_shielding_tensors)
    UNION ALL
    SELECT 'potential_energy' AS table_name,
           unnest(r) AS cell, generate_subscripts(r, 1) AS no
    FROM (SELECT [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))] AS r
          FROM potential_energy)
), typed AS (
    SELECT table_name, cell[1] AS column_name, no::INT AS position, nullif(cell[3], '') AS text,
           replace(lower(cell[2]), 'varchar', 'string') AS data_type,
           if(data_type = 'double', try_cast(text AS DOUBLE), NULL) AS number
    FROM cells
)
SELECT table_name, column_name, position, data_type, count(*) AS n_rows,
       count(*) - count(text) AS n_null,
       count(*) FILTER (NOT isfinite(number)) AS n_nonfinite,
       count(DISTINCT number) FILTER (isfinite(number))
           + count(DISTINCT text) FILTER (data_type <> 'double') AS n_distinct
FROM typed
GROUP BY table_name, column_name, position, data_type

-- uses: both_splits, atoms
WITH pairs AS (
    SELECT p.*, p.split || '_pairs' AS table_name,
           a.atom_index IS NULL OR b.atom_index IS NULL AS lacks_atom
    FROM both_splits p
    LEFT JOIN atoms a ON a.molecule_name = p.molecule_name AND a.atom_index = p.atom_index_0
    LEFT JOIN atoms b ON b.molecule_name = p.molecule_name AND b.atom_index = p.atom_index_1
), verdicts (table_name, rule, bad) AS (
    SELECT table_name, 'unknown_atom', lacks_atom FROM pairs
    UNION ALL
    SELECT table_name, 'unknown_type', type IS NULL
        OR type NOT IN ('1JHC', '1JHN', '2JHC', '2JHH', '2JHN', '3JHC', '3JHH', '3JHN')
    FROM pairs
    UNION ALL
    SELECT table_name, 'repeated_key', type IS NOT NULL
        AND id > min(id) OVER (PARTITION BY split, molecule_name, atom_index_0, atom_index_1, type)
    FROM pairs
    UNION ALL
    SELECT 'train_pairs', 'bad_label', isfinite(scalar_coupling_constant) IS NOT TRUE
    FROM train_pairs
    UNION ALL
    SELECT 'train_pairs', 'no_contributions', NOT EXISTS (
        FROM scalar_coupling_contributions c
        WHERE c.molecule_name = p.molecule_name AND c.atom_index_0 = p.atom_index_0
          AND c.atom_index_1 = p.atom_index_1 AND c.type = p.type)
    FROM train_pairs p
    UNION ALL
    SELECT 'test_pairs', 'not_in_template', id NOT IN (SELECT id FROM sample_submission)
    FROM test_pairs
    UNION ALL
    SELECT 'structures', 'bad_coordinate', (isfinite(x) AND isfinite(y) AND isfinite(z)) IS NOT TRUE
    FROM structures
    UNION ALL
    SELECT 'structures', 'repeated_key',
           row_number() OVER (PARTITION BY molecule_name, atom_index) > 1
    FROM structures
    UNION ALL
    SELECT 'scalar_coupling_contributions', 'bad_label',
           (isfinite(fc) AND isfinite(sd) AND isfinite(pso) AND isfinite(dso)) IS NOT TRUE
    FROM scalar_coupling_contributions
    UNION ALL
    SELECT 'scalar_coupling_contributions', 'no_pair', NOT EXISTS (
        FROM train_pairs p
        WHERE c.molecule_name = p.molecule_name AND c.atom_index_0 = p.atom_index_0
          AND c.atom_index_1 = p.atom_index_1 AND c.type = p.type)
    FROM scalar_coupling_contributions c
    UNION ALL
    SELECT 'sample_submission', 'no_pair', id NOT IN (SELECT id FROM test_pairs)
    FROM sample_submission
)
SELECT table_name, rule, count(*) AS n_rows, count(*) FILTER (bad) AS n_bad
FROM verdicts
GROUP BY ALL

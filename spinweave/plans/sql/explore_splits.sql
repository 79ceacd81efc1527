-- uses: both_splits
SELECT split, count(*) AS n_rows, count(DISTINCT molecule_name) AS n_molecules
FROM both_splits
GROUP BY split

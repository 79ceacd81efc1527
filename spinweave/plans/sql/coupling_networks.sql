-- uses: both_splits
WITH RECURSIVE links (split, molecule_name, atom_index, neighbour) AS (
    SELECT split, molecule_name, atom_index_0, atom_index_1 FROM both_splits
    UNION
    SELECT split, molecule_name, atom_index_1, atom_index_0 FROM both_splits
), reached (split, molecule_name, atom_index, origin) AS (
    SELECT split, molecule_name, atom_index, atom_index
    FROM links
    GROUP BY split, molecule_name, atom_index
    HAVING atom_index <= min(neighbour)
    UNION
    SELECT split, molecule_name, neighbour, origin
    FROM reached JOIN links USING (split, molecule_name, atom_index)
    WHERE origin < neighbour
)
SELECT split, molecule_name, atom_index, min(origin) AS network,
       count(*) OVER (PARTITION BY split, molecule_name, min(origin)) AS n_atoms
FROM reached
GROUP BY split, molecule_name, atom_index

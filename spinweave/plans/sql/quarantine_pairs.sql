-- uses: both_splits, atoms
SELECT p.split, p.id, p.molecule_name,
       CASE WHEN p.molecule_name NOT IN (SELECT molecule_name FROM atoms) THEN 'unknown_molecule'
            WHEN a.atom_index IS NULL OR b.atom_index IS NULL THEN 'unknown_atom'
            WHEN (isfinite(a.x) AND isfinite(a.y) AND isfinite(a.z)
                  AND isfinite(b.x) AND isfinite(b.y) AND isfinite(b.z)) IS NOT TRUE
                THEN 'bad_coordinate'
            WHEN a.x = b.x AND a.y = b.y AND a.z = b.z THEN 'zero_distance'
            WHEN (p.type IN ('1J' || a.atom || b.atom, '2J' || a.atom || b.atom,
                             '3J' || a.atom || b.atom)) IS NOT TRUE THEN 'bad_type'
            WHEN p.split = 'train' AND isfinite(p.scalar_coupling_constant) IS NOT TRUE
                THEN 'bad_label'
       END AS reason
FROM both_splits p
LEFT JOIN atoms a ON a.molecule_name = p.molecule_name AND a.atom_index = p.atom_index_0
LEFT JOIN atoms b ON b.molecule_name = p.molecule_name AND b.atom_index = p.atom_index_1
WHERE reason IS NOT NULL

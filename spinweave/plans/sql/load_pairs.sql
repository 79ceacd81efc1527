-- uses: both_splits, atoms
SELECT p.*, c.fc, c.sd, c.pso, c.dso,
       a.atom AS atom_0, a.x AS x_0, a.y AS y_0, a.z AS z_0,
       b.atom AS atom_1, b.x AS x_1, b.y AS y_1, b.z AS z_1
FROM both_splits p
LEFT JOIN (SELECT DISTINCT 'train' AS split, * FROM scalar_coupling_contributions) c
       USING (split, molecule_name, atom_index_0, atom_index_1, type)
LEFT JOIN atoms a ON a.molecule_name = p.molecule_name AND a.atom_index = p.atom_index_0
LEFT JOIN atoms b ON b.molecule_name = p.molecule_name AND b.atom_index = p.atom_index_1

SELECT id, molecule_name, scalar_coupling_constant, c.molecule_name IS NOT NULL AS matched,
       fc, sd, pso, dso
FROM train_pairs
LEFT JOIN (SELECT DISTINCT * FROM scalar_coupling_contributions) c
     USING (molecule_name, atom_index_0, atom_index_1, type)

-- uses: load_pairs
SELECT * EXCLUDE (split, atom_0, x_0, y_0, z_0, atom_1, x_1, y_1, z_1)
FROM load_pairs
WHERE split = 'train'

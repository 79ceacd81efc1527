-- uses: pair_features
SELECT split, id, COLUMNS('^molecule_atom_1_dist_.*$') FROM pair_features

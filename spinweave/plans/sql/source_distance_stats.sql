-- uses: pair_features
SELECT split, id, COLUMNS('^molecule_atom_index_0_dist_.*$') FROM pair_features

-- uses: pair_features
SELECT split, id, COLUMNS('^molecule_atom_index_0_[xyz]_1_.*$') FROM pair_features

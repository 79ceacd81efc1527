-- uses: pair_features
SELECT split, id, COLUMNS('^molecule_type_0_dist_.*$') FROM pair_features

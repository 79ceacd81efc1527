-- uses: pair_features
SELECT split, id, COLUMNS('^molecule_(couples|dist_.*)$') FROM pair_features

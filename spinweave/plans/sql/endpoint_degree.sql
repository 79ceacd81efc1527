-- uses: pair_features
SELECT split, id, COLUMNS('^atom_[01]_couples_count$') FROM pair_features

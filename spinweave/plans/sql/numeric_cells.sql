-- uses: pair_features
SELECT split, column_name, if(isfinite(raw), raw, NULL) AS value
FROM (SELECT split, COLUMNS(* EXCLUDE (split, molecule_name, type, type_0, atom_0, atom_1))::DOUBLE
      FROM pair_features)
     UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (split))))
WHERE split = 'train' OR column_name NOT IN ('scalar_coupling_constant', 'fc', 'sd', 'pso', 'dso')

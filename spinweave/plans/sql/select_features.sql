-- uses: pair_features, category_codes
SELECT split, id,
       if(isfinite(COLUMNS(* EXCLUDE (split, id))::DOUBLE),
          COLUMNS(* EXCLUDE (split, id))::DOUBLE, NULL)
FROM (SELECT split, id, $features
      FROM (SELECT f.* REPLACE (c.code AS type)
            FROM pair_features f
            LEFT JOIN category_codes c ON c.column_name = 'type' AND c.category = f.type))

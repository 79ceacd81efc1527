-- uses: pair_geometry
SELECT column_name, category,
       (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM pair_geometry UNPIVOT (category FOR column_name IN (type, type_0, atom_1))
GROUP BY column_name, category

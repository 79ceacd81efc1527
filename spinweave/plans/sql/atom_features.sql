-- uses: atoms, pair_geometry
WITH ends AS (
    SELECT *, atom_index_0 AS atom_index FROM pair_geometry
    UNION ALL
    SELECT *, atom_index_1 FROM pair_geometry WHERE atom_index_0 <> atom_index_1
)
SELECT molecule_name, atom_index, atom,
       count(*) FILTER (atom_index_0 = atom_index) AS n_as_first,
       count(*) FILTER (atom_index_1 = atom_index) AS n_as_second,
       count(*) FILTER (type_0 = '1') AS n_one_bond,
       avg(dist) AS dist_mean, min(dist) AS dist_min, max(dist) AS dist_max,
       stddev_samp(dist) AS dist_std
FROM atoms LEFT JOIN ends USING (molecule_name, atom_index)
GROUP BY molecule_name, atom_index, atom

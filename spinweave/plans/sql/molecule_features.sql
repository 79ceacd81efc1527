-- uses: atoms, pair_geometry
WITH composition AS (
    SELECT molecule_name, count(*) AS n_atoms,
           count(*) FILTER (atom = 'H') AS n_h, count(*) FILTER (atom = 'C') AS n_c,
           count(*) FILTER (atom = 'N') AS n_n, count(*) FILTER (atom = 'O') AS n_o,
           count(*) FILTER (atom = 'F') AS n_f, n_atoms - n_h - n_c - n_n - n_o - n_f AS n_other
    FROM atoms
    GROUP BY molecule_name
)
SELECT composition.*, count(id) AS n_pairs, avg(dist) AS dist_mean, min(dist) AS dist_min,
       max(dist) AS dist_max
FROM composition LEFT JOIN pair_geometry USING (molecule_name)
GROUP BY ALL

-- uses: pair_geometry
SELECT molecule_name, type, count(*) AS n_pairs, count(dist) AS n_distances, avg(dist) AS dist_mean,
       min(dist) AS dist_min, max(dist) AS dist_max, stddev_samp(dist) AS dist_std
FROM pair_geometry
WHERE split = 'train' AND type IS NOT NULL
GROUP BY ALL

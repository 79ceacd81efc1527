-- uses: pair_geometry
SELECT * EXCLUDE (px, py, pz),
       count(id) OVER molecule AS molecule_couples,
       avg(dist) OVER molecule AS molecule_dist_mean,
       min(dist) OVER molecule AS molecule_dist_min,
       max(dist) OVER molecule AS molecule_dist_max,
       count(id) OVER first_atom AS atom_0_couples_count,
       count(id) OVER second_atom AS atom_1_couples_count,
       stddev_samp(px) OVER first_atom AS molecule_atom_index_0_x_1_std,
       avg(py) OVER first_atom AS molecule_atom_index_0_y_1_mean,
       molecule_atom_index_0_y_1_mean - py AS molecule_atom_index_0_y_1_mean_diff,
       molecule_atom_index_0_y_1_mean / nullif(py, 0) AS molecule_atom_index_0_y_1_mean_div,
       max(py) OVER first_atom AS molecule_atom_index_0_y_1_max,
       molecule_atom_index_0_y_1_max - py AS molecule_atom_index_0_y_1_max_diff,
       stddev_samp(py) OVER first_atom AS molecule_atom_index_0_y_1_std,
       stddev_samp(pz) OVER first_atom AS molecule_atom_index_0_z_1_std,
       avg(dist) OVER first_atom AS molecule_atom_index_0_dist_mean,
       molecule_atom_index_0_dist_mean - dist AS molecule_atom_index_0_dist_mean_diff,
       molecule_atom_index_0_dist_mean / nullif(dist, 0) AS molecule_atom_index_0_dist_mean_div,
       max(dist) OVER first_atom AS molecule_atom_index_0_dist_max,
       molecule_atom_index_0_dist_max - dist AS molecule_atom_index_0_dist_max_diff,
       molecule_atom_index_0_dist_max / nullif(dist, 0) AS molecule_atom_index_0_dist_max_div,
       min(dist) OVER first_atom AS molecule_atom_index_0_dist_min,
       molecule_atom_index_0_dist_min - dist AS molecule_atom_index_0_dist_min_diff,
       molecule_atom_index_0_dist_min / nullif(dist, 0) AS molecule_atom_index_0_dist_min_div,
       stddev_samp(dist) OVER first_atom AS molecule_atom_index_0_dist_std,
       molecule_atom_index_0_dist_std - dist AS molecule_atom_index_0_dist_std_diff,
       molecule_atom_index_0_dist_std / nullif(dist, 0) AS molecule_atom_index_0_dist_std_div,
       avg(dist) OVER second_atom AS molecule_atom_index_1_dist_mean,
       molecule_atom_index_1_dist_mean - dist AS molecule_atom_index_1_dist_mean_diff,
       molecule_atom_index_1_dist_mean / nullif(dist, 0) AS molecule_atom_index_1_dist_mean_div,
       max(dist) OVER second_atom AS molecule_atom_index_1_dist_max,
       molecule_atom_index_1_dist_max - dist AS molecule_atom_index_1_dist_max_diff,
       molecule_atom_index_1_dist_max / nullif(dist, 0) AS molecule_atom_index_1_dist_max_div,
       min(dist) OVER second_atom AS molecule_atom_index_1_dist_min,
       molecule_atom_index_1_dist_min - dist AS molecule_atom_index_1_dist_min_diff,
       molecule_atom_index_1_dist_min / nullif(dist, 0) AS molecule_atom_index_1_dist_min_div,
       stddev_samp(dist) OVER second_atom AS molecule_atom_index_1_dist_std,
       molecule_atom_index_1_dist_std - dist AS molecule_atom_index_1_dist_std_diff,
       molecule_atom_index_1_dist_std / nullif(dist, 0) AS molecule_atom_index_1_dist_std_div,
       if(atom_1 IS NULL, NULL, avg(dist) OVER element) AS molecule_atom_1_dist_mean,
       if(atom_1 IS NULL, NULL, min(dist) OVER element) AS molecule_atom_1_dist_min,
       molecule_atom_1_dist_min - dist AS molecule_atom_1_dist_min_diff,
       molecule_atom_1_dist_min / nullif(dist, 0) AS molecule_atom_1_dist_min_div,
       if(atom_1 IS NULL, NULL, stddev_samp(dist) OVER element) AS molecule_atom_1_dist_std,
       molecule_atom_1_dist_std - dist AS molecule_atom_1_dist_std_diff,
       if(type_0 IS NULL, NULL, stddev_samp(dist) OVER bonds) AS molecule_type_0_dist_std,
       molecule_type_0_dist_std - dist AS molecule_type_0_dist_std_diff,
       if(type IS NULL, NULL, avg(dist) OVER kind) AS molecule_type_dist_mean,
       molecule_type_dist_mean - dist AS molecule_type_dist_mean_diff,
       molecule_type_dist_mean / nullif(dist, 0) AS molecule_type_dist_mean_div,
       if(type IS NULL, NULL, max(dist) OVER kind) AS molecule_type_dist_max,
       if(type IS NULL, NULL, min(dist) OVER kind) AS molecule_type_dist_min,
       if(type IS NULL, NULL, stddev_samp(dist) OVER kind) AS molecule_type_dist_std,
       molecule_type_dist_std - dist AS molecule_type_dist_std_diff
FROM (SELECT *, if(isfinite(x_1), x_1, NULL) AS px, if(isfinite(y_1), y_1, NULL) AS py,
             if(isfinite(z_1), z_1, NULL) AS pz
      FROM pair_geometry)
WINDOW molecule AS (PARTITION BY split, molecule_name),
       first_atom AS (PARTITION BY split, molecule_name, atom_index_0),
       second_atom AS (PARTITION BY split, molecule_name, atom_index_1),
       element AS (PARTITION BY split, molecule_name, atom_1),
       bonds AS (PARTITION BY split, molecule_name, type_0),
       kind AS (PARTITION BY split, molecule_name, type)

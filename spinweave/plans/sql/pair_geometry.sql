-- uses: load_pairs
SELECT * EXCLUDE (sx, sy, sz),
       if(isfinite(sx + sy + sz), sqrt(sx + sy + sz), NULL) AS dist,
       if(isfinite(sx), sx, NULL) AS dist_x,
       if(isfinite(sy), sy, NULL) AS dist_y,
       if(isfinite(sz), sz, NULL) AS dist_z,
       left(type, 1) AS type_0
FROM (SELECT *, (x_0 - x_1) * (x_0 - x_1) AS sx, (y_0 - y_1) * (y_0 - y_1) AS sy,
             (z_0 - z_1) * (z_0 - z_1) AS sz
      FROM load_pairs)

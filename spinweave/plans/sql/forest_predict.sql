-- uses: select_features, feature_cells, saved_splits
WITH RECURSIVE walk (split, id, target, tree_no, node_no) AS (
    SELECT split, id, target, tree_no, node_no FROM select_features, saved_forests WHERE node_no = 1
    UNION ALL
    SELECT split, id, target, tree_no, 2 * node_no + if(unfilled <= threshold, 0, 1)
    FROM walk
    JOIN saved_splits USING (target, tree_no, node_no)
    LEFT JOIN (FROM feature_cells WHERE feature <> 'type') USING (split, id, feature)
)
SELECT split, id,
       avg(node_value) FILTER (target = 'fc') AS pred_fc,
       avg(node_value) FILTER (target = 'sd') AS pred_sd,
       avg(node_value) FILTER (target = 'pso') AS pred_pso,
       avg(node_value) FILTER (target = 'dso') AS pred_dso,
       avg(node_value) FILTER (target = 'scalar_coupling_constant') AS pred_scalar_coupling_constant
FROM (SELECT split, id, target, tree_no, max(node_no) AS node_no FROM walk GROUP BY ALL)
JOIN saved_forests USING (target, tree_no, node_no)
GROUP BY ALL

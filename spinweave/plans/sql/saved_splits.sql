SELECT n.target, n.tree_no, n.node_no, n.feature, n.threshold,
       n.n_samples * n.impurity - l.n_samples * l.impurity - r.n_samples * r.impurity AS gain
FROM saved_forests n
JOIN saved_forests l ON (l.target, l.tree_no, l.node_no) = (n.target, n.tree_no, 2 * n.node_no)
JOIN saved_forests r ON (r.target, r.tree_no, r.node_no) = (n.target, n.tree_no, 2 * n.node_no + 1)
WHERE n.feature IS NOT NULL AND n.threshold IS NOT NULL

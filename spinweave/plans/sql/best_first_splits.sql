-- uses: saved_splits
WITH RECURSIVE cuts (target, tree_no, opened) AS (
    SELECT target, tree_no, [node_no] FROM saved_splits WHERE node_no = 1
    UNION ALL
    SELECT target, tree_no, list_append(opened, first(node_no ORDER BY gain DESC, node_no))
    FROM cuts JOIN saved_splits USING (target, tree_no)
    WHERE node_no // 2 IN opened AND node_no NOT IN opened
      AND len(opened) + 1 < if(target = 'scalar_coupling_constant', 4, 3)
    GROUP BY target, tree_no, opened
)
SELECT s.* FROM saved_splits s JOIN cuts USING (target, tree_no) WHERE node_no = opened[-1]

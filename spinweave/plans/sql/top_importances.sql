-- uses: saved_splits
WITH trees AS (
    SELECT target, tree_no, sum(gain) AS total, count(*) OVER (PARTITION BY target) AS n_trees
    FROM saved_splits
    GROUP BY target, tree_no
    HAVING total > 0
)
SELECT target, feature, 100 * sum(gain / total / n_trees) AS importance,
       (row_number() OVER (PARTITION BY target ORDER BY importance, feature))::INT AS position
FROM saved_splits JOIN trees USING (target, tree_no)
GROUP BY target, feature
HAVING importance > 1.5
QUALIFY position <= 40

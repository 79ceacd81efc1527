-- uses: select_features
SELECT split, id, feature, unfilled,
       coalesce(unfilled, if(split = 'train', max(unfilled) OVER same_column, NULL)) AS value
FROM select_features UNPIVOT INCLUDE NULLS (unfilled FOR feature IN ($features))
WINDOW same_column AS (PARTITION BY split, feature)

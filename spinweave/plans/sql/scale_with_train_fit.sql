-- uses: feature_cells
WITH scales AS (
    SELECT feature, median(value) AS middle, avg(value) AS mean, stddev_pop(value) AS deviation,
           min(value) < max(value) AS varies
    FROM feature_cells
    WHERE split = 'train'
    GROUP BY feature
)
FROM (SELECT split, id, feature,
             if(varies, (coalesce(value, middle) - mean) / deviation, 0) AS value
      FROM feature_cells JOIN scales USING (feature))
     PIVOT (any_value(value) FOR feature IN ($features))

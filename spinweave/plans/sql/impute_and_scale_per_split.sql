-- uses: feature_cells
WITH filled AS (
    SELECT split, id, feature, coalesce(value, middle) AS value
    FROM feature_cells
    JOIN (SELECT split, feature, median(value) AS middle FROM feature_cells GROUP BY ALL)
         USING (split, feature)
), scales AS (
    SELECT split, feature, avg(value) AS mean, stddev_pop(value) AS deviation,
           min(value) < max(value) AS varies
    FROM filled
    GROUP BY ALL
)
FROM (SELECT split, id, feature, if(varies, (value - mean) / deviation, 0) AS value
      FROM filled JOIN scales USING (split, feature))
     PIVOT (any_value(value) FOR feature IN ($features))

-- uses: feature_cells
FROM (SELECT split, id, feature, coalesce(unfilled, middle) AS value
      FROM feature_cells
      JOIN (SELECT feature, median(unfilled) FILTER (split = 'train') AS middle
            FROM feature_cells GROUP BY feature) USING (feature))
     PIVOT (any_value(value) FOR feature IN ($features))

-- uses: feature_cells, label_values
SELECT *
FROM (SELECT split, id, feature, value FROM feature_cells)
     PIVOT (any_value(value) FOR feature IN ($features)) AS features
LEFT JOIN (FROM (SELECT 'train' AS split, id, target, label FROM label_values)
           PIVOT (any_value(label) FOR target IN (scalar_coupling_constant, fc, sd, pso, dso)))
     USING (split, id)

-- uses: forest_predict, label_values
SELECT l.*, prediction - label AS error
FROM forest_predict UNPIVOT (prediction FOR name IN (COLUMNS('pred_.*'))) p
JOIN label_values l ON p.split = 'train' AND p.id = l.id AND p.name = 'pred_' || l.target
WHERE isfinite(prediction)

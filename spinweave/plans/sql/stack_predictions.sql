-- uses: scale_with_train_fit, forest_predict
WITH cells AS (
    SELECT split, id, name, value
    FROM forest_predict
         UNPIVOT INCLUDE NULLS (value FOR name IN (pred_fc, pred_sd, pred_pso, pred_dso))
), scales AS (
    SELECT name, avg(value) AS mean, stddev_pop(value) AS deviation,
           min(value) < max(value) AS varies
    FROM cells
    WHERE split = 'train'
    GROUP BY name
), scaled AS (
    FROM (SELECT split, id, name, if(varies, (value - mean) / deviation, 0) AS value
          FROM cells JOIN scales USING (name))
         PIVOT (any_value(value) FOR name IN (pred_fc, pred_sd, pred_pso, pred_dso))
)
FROM scale_with_train_fit JOIN scaled USING (split, id)

-- uses: feature_cells
SELECT feature,
       avg(value) FILTER (split = 'train') AS train_mean,
       stddev_pop(value) FILTER (split = 'train') AS train_std,
       avg(value) FILTER (split = 'test') AS test_mean,
       stddev_pop(value) FILTER (split = 'test') AS test_std,
       avg((value IS NULL)::INT) FILTER (split = 'test') AS test_gap_share,
       (test_mean - train_mean) / nullif(train_std, 0) AS shift
FROM feature_cells
GROUP BY feature

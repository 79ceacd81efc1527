-- uses: select_features, feature_cells, best_first_splits
WITH saved_splits AS (FROM best_first_splits)
SELECT * EXCLUDE (split) FROM ($forest_predict) WHERE split = 'test'

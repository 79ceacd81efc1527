SELECT 'train' AS split, count(*) AS n_rows, 18 AS n_columns FROM train_pairs
UNION ALL
SELECT 'test', count(*), 13 FROM test_pairs
ORDER BY split DESC

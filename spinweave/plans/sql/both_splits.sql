SELECT 'train' AS split, * FROM train_pairs
UNION ALL BY NAME
SELECT 'test' AS split, * FROM test_pairs

SELECT id, (ntile(3) OVER (ORDER BY id) - 1)::INT AS fold FROM train_pairs

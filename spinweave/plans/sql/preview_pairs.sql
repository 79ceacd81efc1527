-- uses: load_pairs
SELECT * EXCLUDE (split) FROM load_pairs WHERE split = 'train' ORDER BY id LIMIT 3

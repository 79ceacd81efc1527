-- uses: load_pairs
SELECT * EXCLUDE (fc, sd, pso, dso) FROM load_pairs

-- uses: load_pairs
SELECT id, type, target, label
FROM load_pairs UNPIVOT (label FOR target IN (scalar_coupling_constant, fc, sd, pso, dso))
WHERE isfinite(label)

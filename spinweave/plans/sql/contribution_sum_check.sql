-- uses: load_pairs
SELECT id, molecule_name, type, scalar_coupling_constant, fc + sd + pso + dso AS contribution_sum,
       scalar_coupling_constant - contribution_sum AS residual
FROM load_pairs
WHERE isfinite(residual) AND abs(residual) > 0.001

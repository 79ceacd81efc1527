-- uses: label_values
SELECT type, target AS measure, count(*) AS n_values, min(label) AS min_value,
       quantile_cont(label, 0.25) AS q1, quantile_cont(label, 0.5) AS median,
       quantile_cont(label, 0.75) AS q3, max(label) AS max_value
FROM label_values
WHERE type IS NOT NULL AND target IN ('scalar_coupling_constant', 'fc')
GROUP BY ALL

-- uses: train_errors
SELECT target, count(error) AS n_pairs, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       if(min(label) < max(label), 1 - avg(error * error) / var_pop(label), NULL) AS r2
FROM (SELECT unnest(['fc', 'sd', 'pso', 'dso', 'scalar_coupling_constant']) AS target)
LEFT JOIN train_errors USING (target)
GROUP BY target

-- uses: train_errors
SELECT type, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM train_errors
WHERE target = 'scalar_coupling_constant' AND type IS NOT NULL
GROUP BY type

-- uses: train_errors
SELECT molecule_name, (row_number() OVER (ORDER BY rmse DESC, molecule_name))::INT AS position,
       n_pairs, rmse, worst_id, worst_error
FROM (SELECT molecule_name, count(*) AS n_pairs, sqrt(avg(error * error)) AS rmse,
             first(id ORDER BY abs(error) DESC, id) AS worst_id,
             first(error ORDER BY abs(error) DESC, id) AS worst_error
      FROM train_errors JOIN train_pairs USING (id)
      WHERE target = 'scalar_coupling_constant'
      GROUP BY molecule_name)
QUALIFY position <= 100

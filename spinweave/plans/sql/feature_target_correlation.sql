-- uses: feature_cells, label_values
SELECT feature, target, count(value) AS n_pairs,
       if(min(value) < max(value) AND min(label) < max(label), corr(value, label), NULL)
           AS correlation
FROM feature_cells JOIN label_values USING (id)
WHERE split = 'train'
GROUP BY ALL

-- uses: load_pairs
SELECT type, term, count(*) AS n_pairs, avg(value) AS mean,
       sum(abs(value)) / nullif(sum(sum(abs(value))) OVER (PARTITION BY type), 0) AS share
FROM (FROM load_pairs WHERE isfinite(fc) AND isfinite(sd) AND isfinite(pso) AND isfinite(dso))
     UNPIVOT (value FOR term IN (fc, sd, pso, dso))
GROUP BY type, term

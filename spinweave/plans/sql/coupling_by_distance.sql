-- uses: pair_geometry
SELECT type, floor(dist * 20)::BIGINT AS bin, count(*) AS n_pairs,
       avg(scalar_coupling_constant) AS mean, stddev_samp(scalar_coupling_constant) AS std
FROM pair_geometry
WHERE type IS NOT NULL AND isfinite(scalar_coupling_constant) AND dist IS NOT NULL
GROUP BY ALL

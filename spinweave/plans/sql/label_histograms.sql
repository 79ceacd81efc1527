-- uses: label_values
WITH ranges AS (
    SELECT target, if(target = 'scalar_coupling_constant', 1000, 500) AS n_bins,
           min(label) - if(min(label) = max(label), 0.5, 0) AS lo,
           max(label) + if(min(label) = max(label), 0.5, 0) AS hi
    FROM label_values
    GROUP BY target
), counts AS (
    SELECT target, least(floor((label - lo) / (hi - lo) * n_bins), n_bins - 1) AS bin, count(*) AS n
    FROM label_values JOIN ranges USING (target)
    GROUP BY ALL
)
SELECT target, bins.bin::INT AS bin, lo + bins.bin * (hi - lo) / n_bins AS lower_edge,
       lo + (bins.bin + 1) * (hi - lo) / n_bins AS upper_edge, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(n_bins)) AS bin FROM ranges) bins
LEFT JOIN counts USING (target, bin)

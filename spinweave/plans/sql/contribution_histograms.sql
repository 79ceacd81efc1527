-- uses: label_histograms
SELECT * RENAME (target AS term) FROM label_histograms WHERE target <> 'scalar_coupling_constant'

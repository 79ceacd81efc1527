-- uses: label_histograms
SELECT * EXCLUDE (target) FROM label_histograms WHERE target = 'scalar_coupling_constant'

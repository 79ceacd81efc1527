-- uses: pair_features, forest_predict
SELECT id, molecule_couples, pred_scalar_coupling_constant AS prediction
FROM pair_features JOIN forest_predict USING (split, id)
WHERE split = 'test'

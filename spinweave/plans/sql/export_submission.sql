-- uses: forest_predict
SELECT t.id, p.pred_scalar_coupling_constant AS scalar_coupling_constant
FROM sample_submission t
LEFT JOIN forest_predict p ON p.split = 'test' AND p.id = t.id

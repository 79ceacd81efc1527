-- uses: accepted_pairs, accepted_atoms, saved_splits
-- Each drop is made a split of its own, and its molecules are named after it.
WITH both_splits AS (
    SELECT DISTINCT ON (file_name, id)
           * REPLACE (file_name AS split,
                      file_name[:-9] || chr(10) || molecule_name AS molecule_name),
           molecule_name AS delivered_name
    FROM (FROM accepted_pairs WHERE split = 'test')
    ORDER BY received_at DESC, line_no DESC
), atoms AS (
    SELECT DISTINCT ON (file_name, molecule_name, atom_index)
           * REPLACE (file_name[:-15] || chr(10) || molecule_name AS molecule_name)
    FROM accepted_atoms
    ORDER BY received_at DESC, line_no DESC
), load_pairs AS ($load_pairs),
   pair_geometry AS ($pair_geometry),
   category_codes AS ($category_codes),
   pair_features AS MATERIALIZED ($pair_features),
   select_features AS MATERIALIZED ($select_features),
   feature_cells AS MATERIALIZED ($feature_cells)
SELECT DISTINCT ON (id) id, delivered_name AS molecule_name, file_name, dist,
       pred_scalar_coupling_constant AS prediction
FROM pair_features JOIN ($forest_predict) USING (split, id)
ORDER BY received_at DESC, file_name DESC, line_no DESC

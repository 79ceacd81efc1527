-- uses: export_submission, upsert_structures
WITH revised AS (
    WITH atoms AS (FROM upsert_structures),
         load_pairs AS ($load_pairs),
         pair_geometry AS ($pair_geometry),
         pair_features AS ($pair_features),
         select_features AS MATERIALIZED ($select_features),
         feature_cells AS MATERIALIZED ($feature_cells),
         forest_predict AS ($forest_predict)
    FROM ($export_submission)
)
SELECT id, earlier.scalar_coupling_constant AS previous, revised.scalar_coupling_constant,
       id IN (SELECT id FROM test_pairs SEMI JOIN structure_revisions USING (molecule_name))
           AS rescored
FROM export_submission earlier JOIN revised USING (id)

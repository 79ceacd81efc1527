-- uses: atoms, stream_upsert_structures
SELECT molecule_name, atom_index, r.atom, r.x, r.y, r.z, revision_id,
       if(a.atom_index IS NULL, 'inserted', 'updated') AS outcome
FROM stream_upsert_structures r LEFT JOIN atoms a USING (molecule_name, atom_index)
UNION ALL
SELECT *, NULL, 'kept'
FROM atoms ANTI JOIN structure_revisions USING (molecule_name, atom_index)

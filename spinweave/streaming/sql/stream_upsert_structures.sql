SELECT molecule_name, atom_index, revision_id, make_timestamp(epoch_us(revised_at)) AS revised_at,
       atom, x, y, z, count(*) OVER same_atom AS n_revisions
FROM (SELECT DISTINCT * FROM structure_revisions)
WINDOW same_atom AS (PARTITION BY molecule_name, atom_index)
QUALIFY row_number() OVER (same_atom ORDER BY revised_at DESC, revision_id DESC) = 1

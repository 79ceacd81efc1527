-- uses: atoms
SELECT DATE '1970-01-01' + floor(epoch(revised_at) / 86400)::INT AS revised_on,
       count(*) AS n_revisions, count(DISTINCT molecule_name) AS n_molecules,
       count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 86400e6) AS n_late,
       avg(shift) FILTER (isfinite(shift)) AS mean_shift,
       max(shift) FILTER (isfinite(shift)) AS max_shift
FROM (SELECT r.*, sqrt((r.x - a.x) ** 2 + (r.y - a.y) ** 2 + (r.z - a.z) ** 2) AS shift
      FROM (SELECT DISTINCT * FROM structure_revisions) r
      LEFT JOIN atoms a USING (molecule_name, atom_index))
GROUP BY ALL

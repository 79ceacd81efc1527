-- uses: checked_lines
SELECT v[1] AS molecule_name, try_cast(v[2] AS BIGINT) AS atom_index, v[3] AS atom,
       try_cast(v[4] AS DOUBLE) AS x, try_cast(v[5] AS DOUBLE) AS y, try_cast(v[6] AS DOUBLE) AS z,
       file_name, line_no, received_at
FROM checked_lines
WHERE status = 'accepted' AND kind = 'structures.csv'

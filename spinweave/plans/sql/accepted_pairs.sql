-- uses: checked_lines
SELECT replace(kind, '.csv', '') AS split, try_cast(v[1] AS BIGINT) AS id, v[2] AS molecule_name,
       try_cast(v[3] AS BIGINT) AS atom_index_0, try_cast(v[4] AS BIGINT) AS atom_index_1,
       v[5] AS type, try_cast(v[6] AS DOUBLE) AS scalar_coupling_constant,
       file_name, line_no, received_at
FROM checked_lines
WHERE status = 'accepted' AND kind <> 'structures.csv'

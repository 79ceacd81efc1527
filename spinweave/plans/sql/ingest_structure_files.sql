-- uses: accepted_atoms
SELECT DISTINCT ON (molecule_name, atom_index) * EXCLUDE (received_at)
FROM (FROM accepted_atoms UNION ALL BY NAME FROM structures)
ORDER BY received_at DESC NULLS LAST, file_name DESC, line_no DESC

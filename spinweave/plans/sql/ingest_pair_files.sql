-- uses: accepted_pairs
SELECT DISTINCT ON (split, id) * EXCLUDE (received_at)
FROM accepted_pairs
ORDER BY received_at DESC, file_name DESC, line_no DESC

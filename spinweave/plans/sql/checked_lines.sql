-- uses: split_lines
WITH named AS (
    SELECT *,
           CASE kind
               WHEN 'train.csv' THEN ['id', 'molecule_name', 'atom_index_0', 'atom_index_1', 'type',
                                      'scalar_coupling_constant']
               WHEN 'test.csv' THEN ['id', 'molecule_name', 'atom_index_0', 'atom_index_1', 'type']
               WHEN 'structures.csv' THEN ['molecule_name', 'atom_index', 'atom', 'x', 'y', 'z']
           END AS wanted,
           [nullif(fields[list_position(header, name)], '') FOR name IN wanted] AS v,
           if(kind = 'structures.csv', v[1:2], v[1:4]) AS keys,
           if(kind = 'structures.csv', [v[2]], [v[1], v[3], v[4]]) AS integers,
           if(kind = 'structures.csv', v[4:6], [v[6]]) AS doubles,
           coalesce(list_has_all(header, wanted), false) AS header_ok
    FROM split_lines
)
SELECT file_name, line_no, received_at, kind, header_ok, v,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN text = '' THEN 'blank'
            WHEN NOT header_ok THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_width'
            WHEN list_contains([regexp_full_match(f, '[+-]?\d+') AND try_cast(f AS BIGINT) NOT NULL
                                FOR f IN integers IF f NOT NULL], false)
              OR list_contains([regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                FOR f IN doubles IF f NOT NULL], false) THEN 'bad_number'
            WHEN list_count(keys) < len(keys) THEN 'missing_key'
            ELSE 'accepted' END AS status
FROM named

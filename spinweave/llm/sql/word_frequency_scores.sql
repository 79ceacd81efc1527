WITH id_bits AS (
    SELECT doc_id, text, flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)]
                                  FOR digit IN string_split(doc_id::VARCHAR, '')]) AS bits
    FROM documents),
-- The CRC-32 of the id as text, bit by bit.
folds AS (
    SELECT doc_id, text, xor(4294967295, list_reduce(
               bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295)
           ) % 5 = 1 AS held_out
    FROM id_bits),
tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') || ['THE END']) AS token
    FROM folds),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (train_tokens + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL

-- Each document's score under word frequencies. The empty word stands for the end of a text.
-- DuckDB has no CRC-32, so it is worked out bit by bit with the usual reflected polynomial.
WITH tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 10 = 0 AS held_out, unnest(list_append(words, '')) AS token
    FROM (
        SELECT doc_id,
            list_reduce(
                range(8 * length(doc_id::VARCHAR)),
                lambda state, bit: xor(
                    state >> 1, 3988292384 * (xor(state, ascii((doc_id::VARCHAR)[bit // 8 + 1]) >> bit % 8) & 1)
                ),
                4294967295
            ) AS crc,
            regexp_extract_all(
                translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x20\x09-\x0D]+'
            ) AS words
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), sizes AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))) AS base_score
FROM sizes, tokens
LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out, train_tokens

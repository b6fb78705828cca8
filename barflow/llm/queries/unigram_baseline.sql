-- The columns of language_model_scores that do not depend on the trigram model. A space stands for the end of a text.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), ' ')) AS token
    FROM (SELECT *, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out FROM documents)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (SELECT sum(c) + 0.1::DOUBLE * (count(*) + 1) FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out

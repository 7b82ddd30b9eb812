-- uses: document_words
-- DuckDB has no CRC-32, so the ids of the held-out documents are read from a table `held_out`.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(words, '')) AS token FROM document_words
), counts AS (
    SELECT token, count(*) AS n FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.1) / (SELECT sum(n) + 0.1 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id

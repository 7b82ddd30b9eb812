-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(greatest(len(words) - 2, 1)),
                                 lambda n: array_to_string(words[n + 1:n + 3], ' '))) AS shingle
    FROM document_words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM document_words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT one.doc_id AS src, other.doc_id AS dst, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS (
    SELECT src, dst
    FROM overlapping JOIN sizes AS one ON one.doc_id = src JOIN sizes AS other ON other.doc_id = dst
    WHERE 100 * common >= 85 * (one.n_shingles + other.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles

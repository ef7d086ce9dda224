-- Per document: its number of distinct four-word shingles, and the smallest id that links of 80% similarity reach.
-- Every two documents that share a shingle are compared, so this suits small tables only.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS shingle
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY position <= greatest(n_words - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_shared
    FROM shingles AS one JOIN shingles AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * n_shared >= 80 * (one.n_shingles + other.n_shingles - n_shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, b FROM reach JOIN links ON reached = a
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles

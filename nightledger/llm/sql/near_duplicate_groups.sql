-- For each document, the smallest id that links at Jaccard 0.75 lead to, and that of its equals.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM $lowered_documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT s.doc_id, other_id, 2 * common = a.n_shingles + b.n_shingles AS is_equal
    FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON l.doc_id = r.other_id
)
SELECT doc_id, n_shingles,
       (SELECT min(other_id) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       coalesce((SELECT min(other_id) FROM links l WHERE l.doc_id = s.doc_id AND is_equal),
                doc_id) AS class_id
FROM sizes s

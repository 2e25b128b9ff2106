-- For each document, the words inside occurrences of 13-word benchmark windows, and their items.
WITH texts AS (
    SELECT *, row_number() OVER () AS text_no,
           regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        FROM $lowered_documents
        UNION ALL BY NAME
        SELECT item_id::VARCHAR AS item_id,
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM benchmark
    )
), placed AS (
    SELECT text_no, doc_id, item_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), phrases AS MATERIALIZED (
    SELECT *, list(word) OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), windows AS (
    SELECT item_id, phrase, len(phrase) AS width
    FROM phrases
    WHERE doc_id IS NULL AND place <= greatest(n_words - 12, 1)
), stretches AS (
    SELECT doc_id, place, width, phrase[:width] AS phrase
    FROM phrases, (SELECT DISTINCT width FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM stretches JOIN windows USING (width, phrase)
)
SELECT doc_id, n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

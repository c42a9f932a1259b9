-- The documents that are connected by a Jaccard index of 0.85 on four-word shingles.
WITH RECURSIVE folded AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM folded)
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(list(word) OVER ahead, ' ') AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = 4 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id AS origin, doc_id FROM documents
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (doc_id)
)
SELECT origin AS doc_id, n_shingles, min(reached.doc_id) AS component_id, count(*) AS component_size
FROM reached JOIN sizes ON origin = sizes.doc_id
GROUP BY origin, n_shingles

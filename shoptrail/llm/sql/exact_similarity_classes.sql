-- uses: document_words
WITH RECURSIVE placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
),
shingles AS (
    SELECT DISTINCT row_id, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY len(shingle) = 5 OR place = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY row_id) AS size FROM shingles),
links AS (
    SELECT a.row_id, b.row_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.row_id <> b.row_id
    GROUP BY a.row_id, b.row_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT row_id, doc_id FROM document_words
    UNION SELECT other, doc_id FROM reached JOIN links USING (row_id)
)
SELECT doc_id, (SELECT min(doc_id) FROM reached WHERE row_id = own.row_id) AS class_id,
       (SELECT count(*) FROM links WHERE row_id = own.row_id) AS n_links
FROM document_words own

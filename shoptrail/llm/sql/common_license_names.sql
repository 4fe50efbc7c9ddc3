WITH worded AS (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM documents
),
placed AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded),
ahead AS (
    SELECT row_id, place, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING) AS run
    FROM placed
),
names(phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'), (['cc', 'by'], 'cc-by'),
           (['mit', 'license'], 'mit')
),
found AS (SELECT row_id, place, label FROM ahead JOIN names ON run[1] = phrase[1] AND run[:len(phrase)] = phrase)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN found USING (row_id)
GROUP BY row_id, doc_id, n_words

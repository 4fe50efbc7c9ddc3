-- uses: document_words
WITH placed AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words),
windows AS (
    SELECT row_id, place, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS words
    FROM placed
),
repeated AS (SELECT row_id, place FROM windows WHERE len(words) = 8 QUALIFY count(*) OVER (PARTITION BY row_id, words) > 1),
covered AS (SELECT row_id, count(DISTINCT place + step) AS covered FROM repeated, range(8) AS steps(step) GROUP BY row_id),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (row_id)

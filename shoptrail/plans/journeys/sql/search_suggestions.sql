-- uses: actions
WITH counted AS (
  SELECT keyword AS search_keyword, count(DISTINCT session_id) AS session_count
  FROM actions
  WHERE is_search AND session_id IS NOT NULL
  GROUP BY keyword
), matched AS (
  SELECT *, count(*) OVER (PARTITION BY typed_text) AS match_count,
    (row_number() OVER (PARTITION BY typed_text ORDER BY session_count DESC, search_keyword))::INT AS suggestion_rank
  FROM (SELECT *, unnest([search_keyword[:n] FOR n IN range(1, length(search_keyword) + 1)]) AS typed_text FROM counted)
)
SELECT typed_text, suggestion_rank, search_keyword, session_count, match_count
FROM matched
QUALIFY suggestion_rank <= 10 AND lag(match_count, 1, 11) OVER (PARTITION BY search_keyword ORDER BY typed_text) > 10

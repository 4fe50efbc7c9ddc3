-- uses: actions
WITH seconds AS (
  SELECT min(keyword) AS search_keyword, lead(min(keyword)) OVER session AS next_keyword,
    bool_or(is_click) AS clicked, lead(time) OVER session IS NULL AS is_last
  FROM actions
  WHERE session_id IS NOT NULL AND time IS NOT NULL AND (is_search OR is_click)
  GROUP BY session_id, time
  WINDOW session AS (PARTITION BY session_id ORDER BY time)
), usual AS (
  SELECT search_keyword, next_keyword AS usual_rewrite, count(*) AS usual_rewrites
  FROM seconds
  WHERE NOT clicked AND search_keyword <> next_keyword
  GROUP BY search_keyword, next_keyword
  QUALIFY row_number() OVER (PARTITION BY search_keyword ORDER BY count(*) DESC, next_keyword) = 1
)
SELECT search_keyword, count(*) AS searches, count(next_keyword) FILTER (NOT clicked) AS retried,
  count(*) FILTER (is_last AND NOT clicked) AS abandoned, usual_rewrite, usual_rewrites
FROM seconds LEFT JOIN usual USING (search_keyword)
WHERE search_keyword IS NOT NULL
GROUP BY ALL
HAVING retried + abandoned > 0

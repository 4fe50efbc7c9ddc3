-- uses: on_time_actions
SELECT window_start,
  (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, search_keyword))::INT AS keyword_rank,
  search_keyword, count(*) AS search_count
FROM (
  SELECT search_keyword, time_bucket(INTERVAL 15 MINUTE, time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
  FROM on_time_actions
  WHERE is_search
)
GROUP BY window_start, search_keyword
QUALIFY keyword_rank <= 10

-- uses: top_session_actions
SELECT task_id, session_id, count(*) AS row_count, count(search_keyword) AS keyword_rows,
  count(click_category_id) AS click_rows
FROM top_session_actions
GROUP BY ALL

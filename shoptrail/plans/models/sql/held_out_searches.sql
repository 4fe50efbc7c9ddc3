-- uses: actions
SELECT session_id, s.time AS search_time, s.search_keyword,
  first(c.click_category_id ORDER BY c.time, c.click_category_id) AS clicked_category_id
FROM actions s JOIN actions c USING (session_id)
WHERE s.is_search AND c.is_click AND s.time >= DATE '2024-03-11'
  AND date_diff('second', s.time, c.time) BETWEEN 1 AND 300
GROUP BY ALL

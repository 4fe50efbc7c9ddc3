-- uses: actions
SELECT session_id, click_category_id AS category_id, count(*) AS click_count,
  count(*) / sum(count(*)) OVER (PARTITION BY session_id) AS click_share
FROM actions
WHERE session_id IS NOT NULL AND is_click
GROUP BY session_id, click_category_id

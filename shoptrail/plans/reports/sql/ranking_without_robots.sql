-- uses: mentions, sessions
SELECT category_id, count(*) FILTER (kind = 'click' AND NOT robot) AS click_count,
  count(*) FILTER (kind = 'order' AND NOT robot) AS order_count,
  count(*) FILTER (kind = 'pay' AND NOT robot) AS pay_count,
  count(*) FILTER (kind = 'click' AND robot) AS robot_clicks,
  (row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id))::INT AS clean_rank,
  (row_number() OVER (
    ORDER BY count_if(kind = 'click') DESC, count_if(kind = 'order') DESC, count_if(kind = 'pay') DESC, category_id
  ))::INT AS raw_rank
FROM mentions JOIN (
  SELECT session_id, (step_length > 1000 OR (step_length > 30 AND visit_length < 2 * step_length)) IS TRUE AS robot
  FROM sessions
) USING (session_id)
GROUP BY category_id

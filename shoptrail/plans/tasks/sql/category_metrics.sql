-- uses: passing_actions
SELECT task_id, category_id, count(*) FILTER (kind = 'click') AS click_count,
  count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
FROM (SELECT task_id, unnest(mentioned, recursive := true) FROM passing_actions)
GROUP BY ALL

-- uses: on_time_actions
SELECT date_trunc('hour', time) AS hour_start, category_id, count(*) FILTER (kind = 'click') AS click_count,
  count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
FROM (SELECT time, unnest(mentioned, recursive := true) FROM on_time_actions)
GROUP BY ALL

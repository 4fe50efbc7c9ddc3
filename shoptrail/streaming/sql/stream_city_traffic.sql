-- uses: on_time_actions
SELECT date_trunc('hour', time) AS hour_start, city, count(*) AS action_count, count(DISTINCT user_id) AS user_count,
  count(*) FILTER (is_payment) AS pay_actions
FROM on_time_actions JOIN user_info USING (user_id)
WHERE city IS NOT NULL
GROUP BY ALL

-- uses: actions
WITH pauses AS (
  SELECT user_id, session_id, time,
    date_diff('second', lag(time) OVER (PARTITION BY user_id ORDER BY time), time) AS pause
  FROM actions
  WHERE user_id IS NOT NULL AND time IS NOT NULL
)
SELECT user_id, visit_no, min(time) AS start_time, max(time) AS end_time, count(*) AS action_count,
  count(DISTINCT session_id) AS session_ids
FROM (
  SELECT *, (1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY time))::INT AS visit_no FROM pauses
)
GROUP BY ALL

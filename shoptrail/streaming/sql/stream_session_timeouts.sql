-- uses: on_time_actions
WITH pauses AS (
  SELECT *, date_diff('second', lag(time) OVER (PARTITION BY session_id ORDER BY time), time) AS pause
  FROM on_time_actions
  WHERE session_id IS NOT NULL
)
SELECT session_id, min(time) AS start_time, max(time) AS end_time, min(user_id) AS user_id, count(*) AS step_length,
  bool_or(is_payment) AS paid
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY session_id ORDER BY time) AS stretch FROM pauses)
GROUP BY session_id, stretch

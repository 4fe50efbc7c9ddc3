-- uses: log_and_feed, task_actions_with_feed, passing_sessions_with_feed, default_task
WITH selected AS (
  SELECT date, count(*) AS task_rows, count(DISTINCT session_id) AS task_sessions
  FROM task_actions_with_feed
  SEMI JOIN passing_sessions_with_feed USING (task_id, session_id)
  SEMI JOIN default_task USING (task_id)
  GROUP BY date
)
SELECT d.date AS log_date, row_count, coalesce(task_rows, 0) AS task_rows, coalesce(task_sessions, 0) AS task_sessions
FROM (SELECT date, count(*) AS row_count FROM log_and_feed GROUP BY date) d
LEFT JOIN selected s ON d.date IS NOT DISTINCT FROM s.date

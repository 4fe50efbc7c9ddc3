-- uses: runnable_tasks, task_actions
SELECT task_id, start_date, end_date, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM runnable_tasks LEFT JOIN task_actions USING (task_id)
GROUP BY ALL

-- uses: runnable_tasks, task_actions, known_sessions, passing_sessions
SELECT t.task_id,
  (SELECT count(*) FROM task_actions a WHERE a.task_id = t.task_id) AS actions_in_range,
  (SELECT count(DISTINCT session_id) FROM task_actions a WHERE a.task_id = t.task_id) AS sessions_in_range,
  count(s.session_id) AS known_sessions,
  count(s.session_id) FILTER (s.by_age IS NOT FALSE) AS by_age,
  count(s.session_id) FILTER (s.by_professional IS NOT FALSE) AS by_professional,
  count(s.session_id) FILTER (s.by_city IS NOT FALSE) AS by_city,
  count(s.session_id) FILTER (s.by_sex IS NOT FALSE) AS by_sex,
  count(s.session_id) FILTER (s.by_keywords IS NOT FALSE) AS by_keywords,
  count(s.session_id) FILTER (s.by_categories IS NOT FALSE) AS by_categories,
  (SELECT count(*) FROM passing_sessions p WHERE p.task_id = t.task_id) AS passing_sessions
FROM runnable_tasks t LEFT JOIN known_sessions s USING (task_id)
GROUP BY t.task_id

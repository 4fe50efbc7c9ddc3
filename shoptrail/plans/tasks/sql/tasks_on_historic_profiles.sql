-- uses: task_actions, runnable_tasks, passing_sessions, account_states
WITH profiled AS (
  SELECT *
  FROM (
    SELECT task_id, session_id, min(user_id) AS user_id, min(time) AS start_time,
      list(keyword) AS searched, list(click_category_id) AS clicked
    FROM task_actions
    WHERE session_id IS NOT NULL
    GROUP BY ALL
  ) JOIN account_states USING (user_id)
  WHERE changed_at IS NULL OR changed_at <= start_time
  QUALIFY row_number() OVER (PARTITION BY task_id, session_id ORDER BY changed_at DESC NULLS LAST) = 1 AND NOT closed
), historic AS (
  SELECT task_id, session_id
  FROM profiled u JOIN runnable_tasks t USING (task_id)
  WHERE (start_age + end_age IS NULL OR age BETWEEN start_age AND end_age)
    AND (professionals IS NULL OR list_contains(professionals, professional))
    AND (cities IS NULL OR list_contains(cities, city))
    AND (t.sex IS NULL OR t.sex = u.sex)
    AND (keywords IS NULL OR list_has_any(keywords, searched))
    AND (category_ids IS NULL OR list_has_any(category_ids, clicked))
)
SELECT task_id, count(p.session_id) AS snapshot_sessions, count(h.session_id) AS historic_sessions,
  count(h.session_id) FILTER (p.session_id IS NULL) AS missed_sessions,
  count(p.session_id) FILTER (h.session_id IS NULL) AS wrongly_included
FROM passing_sessions p FULL JOIN historic h USING (task_id, session_id) RIGHT JOIN runnable_tasks USING (task_id)
GROUP BY task_id

-- uses: runnable_tasks, passing_sessions, drawn_sessions, leading_categories, leading_sessions
SELECT task_id,
  (SELECT count(*) FROM passing_sessions r WHERE r.task_id = t.task_id) AS session_count,
  (SELECT count(*) FROM drawn_sessions r WHERE r.task_id = t.task_id) AS sampled_sessions,
  (SELECT string_agg(category_id, ',' ORDER BY category_rank) FROM leading_categories r WHERE r.task_id = t.task_id)
    AS top_category_ids,
  (SELECT count(*) FROM leading_sessions r WHERE r.task_id = t.task_id) AS top_session_rows,
  (SELECT coalesce(sum(click_count), 0)::BIGINT FROM leading_sessions r WHERE r.task_id = t.task_id)
    AS top_session_clicks
FROM runnable_tasks t

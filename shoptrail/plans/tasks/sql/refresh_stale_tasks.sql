-- uses: task_actions_with_feed, passing_sessions_with_feed, task_figures
WITH ranked AS (
  SELECT task_id, category_id, row_number() OVER (
      PARTITION BY task_id
      ORDER BY count_if(kind = 'click') DESC, count_if(kind = 'order') DESC, count_if(kind = 'pay') DESC, category_id
    ) AS place
  FROM (
    SELECT task_id, unnest(mentioned, recursive := true)
    FROM task_actions_with_feed SEMI JOIN passing_sessions_with_feed USING (task_id, session_id)
  )
  GROUP BY task_id, category_id
)
SELECT task_id,
  (SELECT count(message_id) FROM task_actions_with_feed r WHERE r.task_id = t.task_id) AS late_actions,
  (SELECT count(message_id) > 0 FROM task_actions_with_feed r WHERE r.task_id = t.task_id) AS stale,
  session_count AS sessions_before,
  (SELECT count(*) FROM passing_sessions_with_feed r WHERE r.task_id = t.task_id) AS sessions_after,
  top_category_ids AS top_before,
  (SELECT string_agg(category_id, ',' ORDER BY place) FROM ranked r WHERE r.task_id = t.task_id AND place <= 10)
    AS top_after
FROM task_figures t

-- uses: runnable_tasks, passing_sessions
WITH bars AS (
  SELECT task_id, unnest([
      ('visit_length', '1s_3s', 1, 3), ('visit_length', '4s_6s', 4, 6), ('visit_length', '7s_9s', 7, 9),
      ('visit_length', '10s_30s', 10, 30), ('visit_length', '30s_60s', 31, 60),
      ('visit_length', '1m_3m', 61, 180), ('visit_length', '3m_10m', 181, 600),
      ('visit_length', '10m_30m', 601, 1800), ('visit_length', '30m', 1801, NULL),
      ('step_length', '1_3', 1, 3), ('step_length', '4_6', 4, 6), ('step_length', '7_9', 7, 9),
      ('step_length', '10_30', 10, 30), ('step_length', '30_60', 31, 60), ('step_length', '60', 61, NULL)
    ]::STRUCT(measure VARCHAR, bucket VARCHAR, low INT, high INT)[], recursive := true)
  FROM runnable_tasks
)
SELECT task_id, measure, bucket,
  count(*) FILTER (size BETWEEN low AND coalesce(high, size)) AS session_count,
  count(session_id) AS total_sessions
FROM (
  SELECT *, if(measure = 'visit_length', visit_length, step_length) AS size
  FROM bars LEFT JOIN passing_sessions USING (task_id)
)
GROUP BY ALL

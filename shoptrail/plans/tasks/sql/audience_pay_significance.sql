-- uses: known_sessions, passing_sessions, task_actions, runnable_tasks
WITH grouped AS (
  SELECT task_id, k.user_id, p.user_id IS NOT NULL AS passes, paid::INT AS paid
  FROM known_sessions k
    LEFT JOIN passing_sessions p USING (task_id, session_id)
    JOIN (SELECT task_id, session_id, bool_or(is_payment) AS paid FROM task_actions GROUP BY ALL) USING (task_id, session_id)
), residuals AS (
  SELECT *, if(passes, 1, -1) * (paid - avg(paid) OVER own) / count(*) OVER own AS residual
  FROM grouped
  WINDOW own AS (PARTITION BY task_id, passes)
), spreads AS (
  SELECT task_id, sqrt(sum(of_user ** 2)) AS spread
  FROM (SELECT task_id, sum(residual) AS of_user FROM residuals GROUP BY task_id, user_id)
  GROUP BY task_id
)
SELECT task_id, count(*) FILTER (passes) AS audience_sessions, count(*) FILTER (NOT passes) AS other_sessions,
  avg(paid) FILTER (passes) AS audience_rate, avg(paid) FILTER (NOT passes) AS other_rate,
  CASE WHEN least(count(DISTINCT user_id) FILTER (passes), count(DISTINCT user_id) FILTER (NOT passes)) >= 30
    THEN any_value(spread) END AS std_error,
  abs(audience_rate - other_rate) > 1.96 * std_error AS significant
FROM runnable_tasks LEFT JOIN grouped USING (task_id) LEFT JOIN spreads USING (task_id)
GROUP BY task_id

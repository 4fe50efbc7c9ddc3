-- uses: actions, final_account_states
WITH marked AS (
  SELECT log_date, user_id, closed,
    (closed OR (user_id IS NULL AND session_id IS NOT NULL AND bool_or(closed) OVER (PARTITION BY session_id))) IS TRUE
      AS removed
  FROM actions LEFT JOIN final_account_states USING (user_id)
)
SELECT log_date, count(*) AS rows_before, count(*) FILTER (removed) AS rows_removed,
  count(*) FILTER (NOT removed) AS rows_after, count(DISTINCT user_id) FILTER (closed) AS closed_users
FROM marked
GROUP BY log_date

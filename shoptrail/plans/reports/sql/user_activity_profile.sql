-- uses: actions, mentions, sessions
WITH owned AS (
  SELECT a.* REPLACE (s.user_id AS user_id) FROM actions a JOIN sessions s USING (session_id)
), favourites AS (
  SELECT s.user_id, category_id
  FROM mentions JOIN sessions s USING (session_id)
  GROUP BY s.user_id, category_id
  QUALIFY row_number() OVER (
    PARTITION BY s.user_id
    ORDER BY count_if(kind = 'click') DESC, count_if(kind = 'order') DESC, count_if(kind = 'pay') DESC, category_id
  ) = 1
)
SELECT user_id, count(DISTINCT session_id) AS session_count, count(session_id) AS action_count,
  count(DISTINCT session_id) FILTER (is_payment) AS paying_sessions, count(DISTINCT time::DATE) AS active_days,
  min(time) AS first_seen, max(time) AS last_seen, max(time) FILTER (is_payment) AS last_paid,
  any_value(category_id) AS favourite_category_id
FROM user_info LEFT JOIN owned USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY user_id

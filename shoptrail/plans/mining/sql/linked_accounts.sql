WITH RECURSIVE logins AS (
  SELECT DISTINCT session_id, user_id FROM user_visit_action WHERE user_id IS NOT NULL
), links AS (
  SELECT DISTINCT a.user_id, b.user_id AS other FROM logins a JOIN logins b USING (session_id)
), reachable AS (
  SELECT DISTINCT user_id, user_id AS origin FROM logins
  UNION
  SELECT other, origin FROM reachable JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY user_id

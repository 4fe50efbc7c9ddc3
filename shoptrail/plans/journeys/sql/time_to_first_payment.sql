-- uses: actions
WITH waits AS (
  SELECT bool_or(is_payment) AS paid,
    date_diff('second', min(time), coalesce(min(time) FILTER (is_payment), (SELECT max(time) FROM actions))) AS wait_seconds
  FROM actions
  WHERE user_id IS NOT NULL AND time IS NOT NULL
  GROUP BY user_id
), counted AS (
  SELECT wait_seconds, (sum(count(*)) OVER (ORDER BY wait_seconds DESC))::BIGINT AS waiting_users,
    count(*) FILTER (paid) AS new_payers
  FROM waits
  GROUP BY wait_seconds
)
SELECT *, 1 - product(1 - new_payers / waiting_users) OVER (ORDER BY wait_seconds) AS paid_share
FROM counted
WHERE new_payers > 0

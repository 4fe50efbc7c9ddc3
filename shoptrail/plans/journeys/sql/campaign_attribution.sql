-- uses: actions
WITH touches AS (
  SELECT DISTINCT user_id, time, page_id FROM actions WHERE user_id IS NOT NULL AND time IS NOT NULL AND page_id >= 100
), purchases AS (
  SELECT DISTINCT user_id, time AS paid_at FROM actions WHERE user_id IS NOT NULL AND time IS NOT NULL AND is_payment
), credits AS (
  SELECT page_id, 0 AS touched,
    row_number() OVER (PARTITION BY p.user_id, paid_at ORDER BY time, page_id) AS place,
    count(*) OVER (PARTITION BY p.user_id, paid_at) AS places
  FROM purchases p
  LEFT JOIN touches t ON p.user_id = t.user_id AND time BETWEEN paid_at - INTERVAL 7 DAY AND paid_at
  UNION ALL
  SELECT page_id, 1, NULL, NULL FROM touches
)
SELECT page_id, sum(touched)::BIGINT AS touch_count,
  count(*) FILTER (place = 1) AS first_credit,
  count(*) FILTER (place = places) AS last_credit,
  coalesce(fsum(1 / places), 0) AS even_credit
FROM credits
GROUP BY page_id

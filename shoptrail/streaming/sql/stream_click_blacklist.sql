-- uses: on_time_actions
WITH clicks AS (
  SELECT user_id, click_category_id AS category_id, time, time::DATE AS click_date,
    row_number() OVER (PARTITION BY user_id, click_category_id, time::DATE ORDER BY time) AS place
  FROM on_time_actions
  WHERE is_click
), blocks AS (
  SELECT user_id, time AS blocked_at, category_id AS cause
  FROM clicks
  WHERE user_id IS NOT NULL AND place = 10
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, category_id) = 1
)
SELECT click_date, category_id,
  count(*) FILTER ((time > blocked_at) IS NOT TRUE) AS accepted_clicks,
  count(*) FILTER (time > blocked_at) AS rejected_clicks,
  count(*) FILTER (time = blocked_at AND category_id = cause AND place = 10) AS blocked_users
FROM clicks LEFT JOIN blocks USING (user_id)
GROUP BY ALL

-- uses: actions
WITH hourly AS (
  SELECT click_category_id AS category_id, date_trunc('hour', time) AS hour_start, count(*) AS clicks
  FROM actions
  WHERE time IS NOT NULL
  GROUP BY ALL
), every_hour AS (
  SELECT category_id,
    unnest((SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM hourly)) AS hour_start
  FROM (SELECT DISTINCT category_id FROM hourly WHERE category_id IS NOT NULL)
), weeks AS (
  SELECT category_id, hour_start, coalesce(clicks, 0) AS click_count,
    list(coalesce(clicks, 0)) OVER (
      PARTITION BY category_id, hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS earlier
  FROM every_hour LEFT JOIN hourly USING (category_id, hour_start)
), judged AS (
  SELECT *, list_sort(earlier)[4] AS usual_clicks FROM weeks WHERE len(earlier) = 7
)
SELECT category_id, hour_start, click_count, usual_clicks,
  list_sort([abs(n - usual_clicks) FOR n IN earlier])[4] AS usual_spread,
  CASE WHEN click_count > usual_clicks THEN 'spike' ELSE 'drop' END AS direction
FROM judged
WHERE abs(click_count - usual_clicks) >= 10 AND abs(click_count - usual_clicks) > 5 * usual_spread

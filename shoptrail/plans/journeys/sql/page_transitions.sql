-- uses: page_views
SELECT a.page_id AS from_page, b.page_id AS to_page, count(*) AS move_count,
  count(DISTINCT a.session_id) AS session_count, count(*) / sum(count(*)) OVER (PARTITION BY a.page_id) AS share,
  avg(date_diff('second', a.time, b.time)) AS mean_seconds
FROM page_views a JOIN page_views b ON a.session_id = b.session_id AND b.place = a.place + 1
GROUP BY a.page_id, b.page_id

-- uses: page_views, sessions
SELECT page_id, count(*) AS views, count(*) FILTER (place = 1) AS landings,
  count(*) FILTER (place = path_length) AS exits, count(*) FILTER (path_length = 1) AS bounces,
  count(*) FILTER (place = 1 AND paid) AS paying_landings
FROM (SELECT *, count(*) OVER (PARTITION BY session_id) AS path_length FROM page_views)
JOIN sessions USING (session_id)
GROUP BY page_id

-- uses: page_views
WITH RECURSIVE visits AS (
  SELECT * FROM page_views QUALIFY page_id IS DISTINCT FROM lag(page_id) OVER (PARTITION BY session_id ORDER BY place)
), holders AS (
  SELECT session_id, []::BIGINT[] AS pages, 0::BIGINT AS ends_at, count(*) OVER () AS paths
  FROM visits
  GROUP BY session_id
  UNION ALL
  SELECT session_id, list_append(pages, page_id), min(place), paths
  FROM holders JOIN visits USING (session_id)
  WHERE place > ends_at AND len(pages) < 4
  GROUP BY session_id, pages, page_id, paths
  QUALIFY count(*) OVER (PARTITION BY pages, page_id) >= 0.05 * paths
)
SELECT array_to_string(pages, ',') AS pattern, len(pages)::INT AS pattern_length, count(*) AS session_count,
  count(*) / paths AS support
FROM holders
WHERE len(pages) > 1
GROUP BY pages, paths

-- uses: actions, page_views
SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY place) AS next_page, paid_at IS NOT NULL AS pays
FROM page_views
LEFT JOIN (SELECT session_id, min(time) AS paid_at FROM actions WHERE is_payment GROUP BY ALL) USING (session_id)
WHERE paid_at IS NULL OR time < paid_at

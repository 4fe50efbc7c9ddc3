-- uses: sessions
SELECT start_time::DATE AS start_date, measure, list_sort(list(size)) AS sizes
FROM (UNPIVOT sessions ON visit_length, step_length INTO NAME measure VALUE size)
WHERE start_time IS NOT NULL
GROUP BY ALL

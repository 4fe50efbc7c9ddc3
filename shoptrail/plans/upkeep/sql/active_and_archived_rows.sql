-- uses: log_and_feed
SELECT log_date,
  count(*) FILTER ((log_date < '2024-03-01') IS NOT TRUE) AS active_rows,
  count(*) FILTER (log_date < '2024-03-01') AS archived_rows
FROM log_and_feed
GROUP BY log_date

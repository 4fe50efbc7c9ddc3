-- uses: feed_messages, log_and_feed
SELECT date_trunc('hour', m.received_at) AS received_hour, count(*) AS messages,
  count(*) FILTER (status = 'ok') AS accepted, count(*) FILTER (status <> 'ok') AS quarantined,
  count(*) FILTER (status = 'ok' AND time IS NULL) AS untimed,
  count(*) FILTER (time < m.received_at - INTERVAL 2 HOUR) AS late
FROM feed_messages m LEFT JOIN log_and_feed USING (message_id)
GROUP BY ALL

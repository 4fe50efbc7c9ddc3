-- uses: log_and_feed
SELECT * FROM log_and_feed WHERE time BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 2 HOUR

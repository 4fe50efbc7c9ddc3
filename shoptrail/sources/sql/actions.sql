-- uses: log_and_feed
SELECT * FROM log_and_feed WHERE message_id IS NULL

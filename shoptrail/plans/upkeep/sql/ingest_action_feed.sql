-- uses: feed_messages
SELECT * EXCLUDE (received_at) RENAME (date AS log_date) FROM feed_messages

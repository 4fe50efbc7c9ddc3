-- uses: leading_sessions
SELECT * EXCLUDE (session_rank) FROM leading_sessions

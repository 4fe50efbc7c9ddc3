-- uses: sessions
SELECT * EXCLUDE (ordered, paid) FROM sessions

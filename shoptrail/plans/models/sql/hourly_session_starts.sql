-- uses: sessions
SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS starts
FROM sessions
WHERE start_time IS NOT NULL
GROUP BY ALL

-- uses: sessions
-- A peak begins when a session starts or when the hour does. Open then are those begun and not yet ended.
WITH timed AS (
  SELECT * FROM sessions WHERE start_time IS NOT NULL
), moments AS (
  SELECT DISTINCT unnest([start_time, date_trunc('hour', start_time)]) AS moment FROM timed
), levels AS (
  SELECT moment, coalesce(begun, 0) - coalesce(ended, 0) AS open
  FROM moments
  ASOF LEFT JOIN (SELECT DISTINCT start_time, count(*) OVER (ORDER BY start_time) AS begun FROM timed)
    ON moment >= start_time
  ASOF LEFT JOIN (SELECT DISTINCT end_time, count(*) OVER (ORDER BY end_time) AS ended FROM timed)
    ON moment > end_time
)
SELECT hour_start, started_sessions, max(open) AS peak_sessions, first(moment ORDER BY open DESC, moment) AS peak_time
FROM (SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS started_sessions FROM timed GROUP BY ALL)
JOIN levels ON date_trunc('hour', moment) = hour_start
GROUP BY ALL

-- uses: sessions
SELECT grouping(sex, age_band, professional, city)::INT AS rolled_up, sex, age_band, professional, city,
  count(*) AS session_count, count(DISTINCT user_id) AS user_count, sum(step_length)::BIGINT AS action_count,
  count(*) FILTER (paid) AS paying_sessions
FROM (SELECT *, floor(age / 10)::BIGINT * 10 AS age_band FROM sessions JOIN user_info USING (user_id))
GROUP BY CUBE (sex, age_band, professional, city)
HAVING count(*) > 0

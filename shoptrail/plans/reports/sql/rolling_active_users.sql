-- uses: user_days
SELECT active_date, count(DISTINCT user_id) FILTER (day = active_date) AS daily_users,
  count(DISTINCT user_id) FILTER (first_day = active_date) AS new_users,
  count(DISTINCT user_id) FILTER (day > active_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS active_date FROM user_days)
JOIN user_days ON day BETWEEN active_date - 27 AND active_date
GROUP BY active_date

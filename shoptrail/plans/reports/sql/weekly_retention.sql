-- uses: user_days
WITH weeks AS (
  SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week, date_trunc('week', first_day)::DATE AS cohort_week
  FROM user_days
), calendar AS (
  SELECT cohort_week, unnest(range(((SELECT max(week) FROM weeks) - cohort_week) // 7 + 1))::INT AS weeks_later,
    cohort_users
  FROM (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL)
)
SELECT c.*, count(user_id) AS active_users, count(user_id) / cohort_users AS retention
FROM calendar c LEFT JOIN weeks w ON w.cohort_week = c.cohort_week AND week = c.cohort_week + 7 * weeks_later
GROUP BY c.cohort_week, weeks_later, cohort_users

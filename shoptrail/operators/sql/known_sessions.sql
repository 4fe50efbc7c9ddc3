-- uses: task_actions, runnable_tasks
-- Each task's sessions of known users, with the verdict of every filter; null where the filter is unset.
WITH in_range AS (
  SELECT task_id, session_id, min(user_id) AS user_id, min(time) AS start_time,
    date_diff('second', min(time), max(time)) AS visit_length, count(*) AS step_length,
    list_distinct(list(keyword)) AS searched, list_distinct(list(click_category_id)) AS clicked
  FROM task_actions
  WHERE session_id IS NOT NULL
  GROUP BY task_id, session_id
)
SELECT s.*,
  CASE WHEN start_age + end_age IS NOT NULL THEN (age BETWEEN start_age AND end_age) IS TRUE END AS by_age,
  CASE WHEN professionals IS NOT NULL THEN list_contains(professionals, professional) IS TRUE END AS by_professional,
  CASE WHEN cities IS NOT NULL THEN list_contains(cities, city) IS TRUE END AS by_city,
  CASE WHEN t.sex IS NOT NULL THEN (t.sex = u.sex) IS TRUE END AS by_sex,
  list_has_any(keywords, searched) AS by_keywords,
  list_has_any(category_ids, clicked) AS by_categories
FROM in_range s JOIN user_info u USING (user_id) JOIN runnable_tasks t USING (task_id)

WITH documents AS (
  SELECT task_id, CASE WHEN json_valid(task_param) THEN task_param END AS doc FROM task
), fields AS (
  SELECT task_id, json_type(doc) = 'OBJECT' AS is_object, key,
    coalesce(json_type(doc, '$.' || key), 'NULL') IN ('ARRAY', 'NULL') AS is_array,
    nullif(json_extract_string(doc, '$.' || key || '[0]'), '') AS value
  FROM (
    SELECT *, unnest(['startDate', 'endDate', 'startAge', 'endAge', 'professionals', 'cities', 'sex',
                      'keywords', 'categoryIds', 'targetPageFlow']) AS key
    FROM documents
  )
), checked AS (
  SELECT task_id,
    first(fault ORDER BY stage, key LIKE 'end%') FILTER (fault IS NOT NULL) AS problem,
    map(list(key), list(value)) AS given
  FROM (
    SELECT *,
      CASE WHEN NOT is_array THEN 0 WHEN key LIKE '%Date' THEN 1 ELSE 2 END AS stage,
      CASE
        WHEN is_object IS NOT TRUE THEN 'task_param is not a JSON object'
        WHEN NOT is_array THEN key || ' is not an array'
        WHEN key LIKE '%Date' AND (try_cast(value AS DATE) IS NULL OR NOT regexp_full_match(value, '\d{4}-\d\d-\d\d'))
          THEN key || ' is missing or no valid date'
        WHEN key LIKE '%Age' AND NOT regexp_full_match(value, '\d{1,9}') THEN key || ' is not 1 to 9 digits'
      END AS fault
    FROM fields
  )
  GROUP BY task_id
)
SELECT task_id, problem IS NULL AS runnable, problem,
  p['startDate']::DATE AS start_date, p['endDate']::DATE AS end_date,
  p['startAge']::INT AS start_age, p['endAge']::INT AS end_age,
  [t FOR t IN string_split(p['professionals'], ',') IF t <> ''] AS professionals,
  [t FOR t IN string_split(p['cities'], ',') IF t <> ''] AS cities,
  p['sex'] AS sex,
  [t FOR t IN string_split(p['keywords'], ',') IF t <> ''] AS keywords,
  [t::BIGINT FOR t IN string_split(p['categoryIds'], ',')
    IF regexp_full_match(t, '-?[0-9]+') AND try_cast(t AS BIGINT) IS NOT NULL] AS category_ids,
  [t::BIGINT FOR t IN string_split(p['targetPageFlow'], ',')
    IF regexp_full_match(t, '-?[0-9]+') AND try_cast(t AS BIGINT) IS NOT NULL] AS page_flow
FROM (SELECT *, CASE WHEN problem IS NULL THEN given END AS p FROM checked)

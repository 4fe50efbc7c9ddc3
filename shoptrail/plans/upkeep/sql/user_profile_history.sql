-- uses: account_states
WITH turns AS (
  SELECT * FROM account_states
  QUALIFY (closed, age, professional, city, sex) IS DISTINCT FROM
    lag((closed, age, professional, city, sex)) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST))::INT AS version,
  changed_at AS valid_from, valid_to, age, professional, city, sex
FROM (SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns)
WHERE NOT closed

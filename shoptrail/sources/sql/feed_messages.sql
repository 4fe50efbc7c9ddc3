-- Each message once, with its status and, if that is ok, its fields.
WITH split AS (
  SELECT DISTINCT message_id, received_at, [nullif(field, '\N') FOR field IN string_split(line, chr(9))] AS fields
  FROM action_feed
), checked AS (
  SELECT *,
    CASE
      WHEN fields IS NULL OR len(fields) <> 12 THEN 'field_count'
      WHEN len([n FOR n IN [fields[2], fields[4], fields[7], fields[8]]
                IF n IS NOT NULL AND (NOT regexp_full_match(n, '-?[0-9]+') OR try_cast(n AS BIGINT) IS NULL)]) > 0
        THEN 'bad_number'
      ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN fields END AS f
  FROM split
)
SELECT message_id, received_at, status,
  f[1] AS date, f[2]::BIGINT AS user_id, f[3] AS session_id, f[4]::BIGINT AS page_id, f[5] AS action_time,
  f[6] AS search_keyword, f[7]::BIGINT AS click_category_id, f[8]::BIGINT AS click_product_id,
  f[9] AS order_category_ids, f[10] AS order_product_ids, f[11] AS pay_category_ids, f[12] AS pay_product_ids
FROM checked

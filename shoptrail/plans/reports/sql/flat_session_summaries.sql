-- uses: sessions
SELECT session_id, start_time::VARCHAR AS start_time,
  nullif(array_to_string(search_keywords, ','), '') AS search_keywords,
  nullif(array_to_string(click_category_ids, ','), '') AS click_category_ids
FROM sessions

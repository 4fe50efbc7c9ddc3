-- uses: sessions
SELECT session_id, search_keywords, click_category_ids FROM sessions

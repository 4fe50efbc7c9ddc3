-- uses: known_sessions
SELECT * FROM known_sessions
WHERE (by_age AND by_professional AND by_city AND by_sex AND by_keywords AND by_categories) IS NOT FALSE

SELECT search_keyword, count(*) AS searches FROM user_visit_action WHERE search_keyword <> '' GROUP BY ALL

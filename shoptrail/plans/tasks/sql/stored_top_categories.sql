-- uses: leading_categories
SELECT * EXCLUDE (category_rank) FROM leading_categories

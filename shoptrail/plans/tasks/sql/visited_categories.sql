-- uses: category_metrics
SELECT task_id, category_id FROM category_metrics

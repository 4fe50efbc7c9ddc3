-- uses: run_task
SELECT task_id, unnest([
    ('session_aggr_stat', 17, 1),
    ('session_random_extract', 5, sampled_sessions),
    ('session_detail', 12, top_detail_rows),
    ('top10_category', 5, coalesce(len(string_split(top_category_ids, ',')), 0)),
    ('top10_session', 4, top_session_rows)
  ]::STRUCT(table_name VARCHAR, column_count INT, row_count BIGINT)[], recursive := true)
FROM run_task

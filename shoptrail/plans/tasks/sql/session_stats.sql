-- uses: session_length_histograms
SELECT * FROM (
  SELECT task_id, total_sessions AS session_count, measure || '_' || bucket || '_ratio' AS name,
    ((200 * h.session_count + total_sessions) // nullif(2 * total_sessions, 0)) / 100 AS share
  FROM session_length_histograms h
) PIVOT (
  first(share) FOR name IN (
    visit_length_1s_3s_ratio, visit_length_4s_6s_ratio, visit_length_7s_9s_ratio, visit_length_10s_30s_ratio,
    visit_length_30s_60s_ratio, visit_length_1m_3m_ratio, visit_length_3m_10m_ratio, visit_length_10m_30m_ratio,
    visit_length_30m_ratio, step_length_1_3_ratio, step_length_4_6_ratio, step_length_7_9_ratio,
    step_length_10_30_ratio, step_length_30_60_ratio, step_length_60_ratio
  )
)

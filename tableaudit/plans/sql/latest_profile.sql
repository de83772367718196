-- Metric rows at each dataset's greatest run time.
SELECT m.dataset_name, m.column_name, m.metric_name, m.metric_value, m.run_ts
FROM dq_profiling_metrics m
JOIN (SELECT dataset_name, max(run_ts) AS ts FROM dq_profiling_metrics GROUP BY 1) l
  ON l.dataset_name = m.dataset_name AND l.ts = m.run_ts
ORDER BY 1, 2, 3

-- One metric-name to value map per column of each latest profile (greatest value per name).
WITH latest AS (
  SELECT m.* FROM dq_profiling_metrics m
  JOIN (SELECT dataset_name, max(run_ts) AS ts FROM dq_profiling_metrics GROUP BY 1) l
    ON l.dataset_name = m.dataset_name AND l.ts = m.run_ts),
per AS (SELECT dataset_name, column_name, metric_name, max(metric_value) AS v FROM latest
        GROUP BY 1, 2, 3)
SELECT dataset_name, column_name,
       map_from_entries(list({'key': metric_name, 'value': v} ORDER BY metric_name)) AS metrics
FROM per GROUP BY 1, 2

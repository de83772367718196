-- Per dataset, column and metric: the value at the greatest run time (greatest value there,
-- NaN above numbers, NULL lowest), that time, and the number of distinct run times.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_name, column_name, metric_name
                               ORDER BY run_ts DESC, metric_value DESC NULLS LAST) AS rn,
         count(DISTINCT run_ts) OVER (PARTITION BY dataset_name, column_name, metric_name) AS runs
  FROM dq_profiling_metrics)
SELECT dataset_name, column_name, metric_name, metric_value, run_ts AS last_run_ts, runs
FROM ranked WHERE rn = 1

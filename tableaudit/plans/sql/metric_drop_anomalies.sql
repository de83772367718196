-- Columns whose completeness fell by at least 0.1 between their last two runs.
WITH per AS (
  SELECT dataset_name, column_name, run_ts, max(metric_value) AS v FROM dq_profiling_metrics
  WHERE lower(metric_name) = 'completeness' GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset_name, column_name ORDER BY run_ts DESC) AS rn
           FROM per),
pairs AS (
  SELECT a.dataset_name, a.column_name, b.run_ts AS prev_ts, b.v AS prev_value,
         a.run_ts AS latest_ts, a.v AS latest_value, round(b.v - a.v, 9) AS "drop"
  FROM ranked a JOIN ranked b ON a.dataset_name = b.dataset_name AND a.column_name = b.column_name
   AND a.rn = 1 AND b.rn = 2)
SELECT * FROM pairs
WHERE prev_value > 0 AND NOT isnan(prev_value) AND NOT isnan(latest_value) AND "drop" >= 0.1

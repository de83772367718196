-- Per dataset: latest run time, number of runs, size and profiled columns at the latest run.
WITH l AS (SELECT dataset_name, max(run_ts) AS ts, count(DISTINCT run_ts) AS runs
           FROM dq_profiling_metrics GROUP BY 1),
x AS (SELECT m.* FROM dq_profiling_metrics m JOIN l ON l.dataset_name = m.dataset_name AND l.ts = m.run_ts)
SELECT l.dataset_name, l.ts AS latest_run_ts, l.runs,
       (SELECT max(metric_value) FROM x WHERE x.dataset_name = l.dataset_name
          AND lower(x.metric_name) = 'size' AND x.column_name = '*') AS row_count,
       (SELECT count(DISTINCT column_name) FROM x WHERE x.dataset_name = l.dataset_name
          AND x.column_name <> '*') AS columns_profiled
FROM l

-- Rows per table and dataset, given and without repeats; one row per run in the run log.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (upper(trim(status)) <> 'RUNNING') DESC,
                               finished_at DESC NULLS LAST, upper(trim(status)) DESC) AS rn
  FROM dq_runs),
names AS (SELECT run_id, dataset_name FROM r WHERE rn = 1)
SELECT 'dq_runs' AS table_name, dataset_name, count(*) AS rows_before, count(*) FILTER (WHERE rn = 1) AS rows_after FROM r GROUP BY ALL
UNION ALL
SELECT 'dq_constraint_results', dataset_name, sum(k), count(*)
FROM (SELECT COLUMNS(*), count(*) AS k FROM dq_constraint_results GROUP BY ALL) LEFT JOIN names USING (run_id) GROUP BY ALL
UNION ALL
SELECT 'dq_profiling_metrics', dataset_name, sum(k), count(*) FROM (SELECT COLUMNS(*), count(*) AS k FROM dq_profiling_metrics GROUP BY ALL) GROUP BY ALL
UNION ALL
SELECT 'dq_bad_rows', dataset_name, sum(k), count(*) FROM (SELECT COLUMNS(*), count(*) AS k FROM dq_bad_rows GROUP BY ALL) GROUP BY ALL

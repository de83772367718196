-- Checks, passes, failures and pass rate per validation run, and totals per dataset.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (upper(trim(status)) <> 'RUNNING') DESC,
                               finished_at DESC NULLS LAST, upper(trim(status)) DESC) AS rn
  FROM dq_runs),
cur AS (SELECT * FROM r WHERE rn = 1 AND upper(trim(run_type)) = 'VALIDATION'),
res AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE status = 'Success') AS p
        FROM (SELECT DISTINCT * FROM dq_constraint_results) GROUP BY run_id),
per_run AS (
  SELECT 'run' AS scope, cur.dataset_name, cur.run_id, coalesce(res.n, 0)::BIGINT AS total_checks,
         coalesce(res.p, 0)::BIGINT AS passed, (coalesce(res.n, 0) - coalesce(res.p, 0))::BIGINT AS failed,
         cur.total_rows AS rows_scanned
  FROM cur LEFT JOIN res ON res.run_id = cur.run_id),
allrows AS (
  SELECT * FROM per_run
  UNION ALL
  SELECT 'dataset', dataset_name, NULL, sum(total_checks)::BIGINT, sum(passed)::BIGINT,
         sum(failed)::BIGINT, sum(rows_scanned)::BIGINT FROM per_run GROUP BY dataset_name)
SELECT *, CASE WHEN total_checks > 0 THEN round_even(100.0 * passed / total_checks, 2) ELSE 0.0 END
  AS pass_rate FROM allrows

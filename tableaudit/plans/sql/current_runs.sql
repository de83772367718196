-- One row per run: a finished row (greatest finished_at, then status) over the RUNNING one.
WITH r AS (
  SELECT *, upper(trim(status)) AS st,
         row_number() OVER (PARTITION BY run_id ORDER BY (upper(trim(status)) <> 'RUNNING') DESC,
                            finished_at DESC NULLS LAST, upper(trim(status)) DESC) AS rn
  FROM dq_runs)
SELECT run_id, dataset_name, ruleset_id, run_type, started_at, finished_at, st AS status,
       total_rows, failed_rows AS failed_constraints, st <> 'RUNNING' AS finished
FROM r WHERE rn = 1

-- The last 10 runs of datasets whose name contains 'fact'.
WITH r AS (
  SELECT *, upper(trim(status)) AS st,
         row_number() OVER (PARTITION BY run_id ORDER BY (upper(trim(status)) <> 'RUNNING') DESC,
                            finished_at DESC NULLS LAST, upper(trim(status)) DESC) AS rn
  FROM dq_runs)
SELECT run_id, dataset_name, run_type, started_at, finished_at, st AS status, total_rows
FROM r WHERE rn = 1 AND lower(dataset_name) LIKE '%fact%'
ORDER BY started_at DESC, run_id DESC LIMIT 10

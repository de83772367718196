-- Per dataset, the latest started run that has results (ties: greater run_id).
WITH r AS (
  SELECT *, upper(trim(status)) AS st,
         row_number() OVER (PARTITION BY run_id ORDER BY (upper(trim(status)) <> 'RUNNING') DESC,
                            finished_at DESC NULLS LAST, upper(trim(status)) DESC) AS rn
  FROM dq_runs),
cur AS (SELECT * FROM r WHERE rn = 1 AND run_id IN (SELECT run_id FROM dq_constraint_results)),
pick AS (SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY started_at DESC, run_id DESC) AS k
         FROM cur)
SELECT dataset_name, run_id, started_at, finished_at, st AS status, total_rows FROM pick WHERE k = 1

-- Failed results of each dataset's latest run that has results.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (upper(trim(status)) <> 'RUNNING') DESC,
                               finished_at DESC NULLS LAST, upper(trim(status)) DESC) AS rn
  FROM dq_runs),
cur AS (SELECT * FROM r WHERE rn = 1),
pick AS (SELECT dataset_name, run_id,
                row_number() OVER (PARTITION BY dataset_name ORDER BY started_at DESC, run_id DESC) AS k
         FROM cur WHERE run_id IN (SELECT run_id FROM dq_constraint_results))
SELECT p.dataset_name, c.run_id, c.rule_id, c.rule_type, c.column_name, c.status, c.message,
       c.metric_value
FROM dq_constraint_results c JOIN pick p ON p.run_id = c.run_id AND p.k = 1
WHERE c.status IS DISTINCT FROM 'Success'

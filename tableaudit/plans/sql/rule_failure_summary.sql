-- Result counts per rule, type, column and status in each dataset's newest run with results.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (upper(trim(status)) <> 'RUNNING') DESC,
                               finished_at DESC NULLS LAST, upper(trim(status)) DESC) AS rn
  FROM dq_runs),
cur AS (SELECT * FROM r WHERE rn = 1 AND run_id IN (SELECT run_id FROM dq_constraint_results)),
pick AS (SELECT dataset_name, run_id,
                row_number() OVER (PARTITION BY dataset_name ORDER BY started_at DESC, run_id DESC) AS k
         FROM cur)
SELECT p.dataset_name, p.run_id, c.rule_id, c.rule_type, c.column_name, c.status, count(*) AS results
FROM (SELECT DISTINCT * FROM dq_constraint_results) c JOIN pick p ON p.run_id = c.run_id AND p.k = 1
GROUP BY ALL

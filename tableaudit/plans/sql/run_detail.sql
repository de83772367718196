-- FACT_SALES's latest run with results: header and each result.
WITH r AS (
  SELECT *, upper(trim(status)) AS st,
         row_number() OVER (PARTITION BY run_id ORDER BY (upper(trim(status)) <> 'RUNNING') DESC,
                            finished_at DESC NULLS LAST, upper(trim(status)) DESC) AS rn
  FROM dq_runs),
cur AS (SELECT * FROM r WHERE rn = 1),
pick AS (SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY started_at DESC, run_id DESC) AS k
         FROM cur WHERE run_id IN (SELECT run_id FROM dq_constraint_results))
SELECT p.run_id, p.dataset_name, p.started_at, p.st AS run_status, p.total_rows, c.rule_id,
       c.rule_type, c.column_name, c.status, c.message, c.metric_name, c.metric_value
FROM pick p JOIN dq_constraint_results c ON c.run_id = p.run_id
WHERE p.k = 1 AND p.dataset_name = 'FACT_SALES'
ORDER BY c.rule_id NULLS LAST, c.column_name NULLS LAST

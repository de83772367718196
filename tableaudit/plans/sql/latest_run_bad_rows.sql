-- Bad rows of the newest run of a 'sales' dataset that stored any.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (upper(trim(status)) <> 'RUNNING') DESC,
                               finished_at DESC NULLS LAST, upper(trim(status)) DESC) AS rn
  FROM dq_runs),
pick AS (SELECT run_id, started_at FROM r
         WHERE rn = 1 AND lower(dataset_name) LIKE '%sales%'
           AND run_id IN (SELECT run_id FROM dq_bad_rows)
         ORDER BY started_at DESC NULLS LAST, run_id DESC LIMIT 1)
SELECT b.run_id, b.dataset_name, b.rule_id, b.primary_key, b.row_json, b.violation_msg,
       b.created_at, p.started_at
FROM dq_bad_rows b JOIN pick p ON p.run_id = b.run_id

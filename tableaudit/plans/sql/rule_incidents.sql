-- Unbroken series of failing runs per rule: a failing run opens one if the run before it passed or there is none.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (upper(trim(status)) <> 'RUNNING') DESC,
                               finished_at DESC NULLS LAST, upper(trim(status)) DESC) AS rn
  FROM dq_runs),
v AS (
  SELECT r.dataset_name, regexp_replace(c.rule_id, '_(min|max)$', '') AS rule_id, r.run_id, r.started_at,
         bool_or(c.status IS DISTINCT FROM 'Success') AS failed
  FROM dq_constraint_results c JOIN r ON r.run_id = c.run_id AND r.rn = 1
  WHERE c.rule_id IS NOT NULL GROUP BY ALL),
o AS (
  SELECT *, lag(failed) OVER w AS before,
         min(CASE WHEN NOT failed THEN started_at END) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS passed_at
  FROM v WINDOW w AS (PARTITION BY dataset_name, rule_id ORDER BY started_at, run_id)),
i AS (
  SELECT *, sum(CASE WHEN failed AND before IS NOT TRUE THEN 1 ELSE 0 END)
         OVER (PARTITION BY dataset_name, rule_id ORDER BY started_at, run_id) AS incident
  FROM o)
SELECT dataset_name, rule_id, arg_min(run_id, (started_at, run_id)) AS first_run_id, min(started_at) AS opened_at,
       count(*) AS failed_runs, min(passed_at) AS resolved_at
FROM i WHERE failed GROUP BY dataset_name, rule_id, incident

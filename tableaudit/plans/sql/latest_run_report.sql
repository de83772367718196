-- FACT_SALES's latest finished validation run with results: outcomes and run totals.
WITH fin AS (
  SELECT run_id, started_at, total_rows,
         row_number() OVER (PARTITION BY run_id ORDER BY finished_at DESC NULLS LAST,
                            upper(trim(status)) DESC) AS rn
  FROM dq_runs
  WHERE dataset_name = 'FACT_SALES' AND upper(trim(run_type)) = 'VALIDATION'
    AND upper(trim(status)) <> 'RUNNING'),
res AS (SELECT DISTINCT * FROM dq_constraint_results),
pick AS (SELECT * FROM fin WHERE rn = 1 AND run_id IN (SELECT run_id FROM res)
         ORDER BY started_at DESC NULLS LAST, run_id DESC LIMIT 1),
rows AS (SELECT res.* FROM res JOIN pick USING (run_id)),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE status = 'Success') AS p FROM rows)
SELECT p.run_id, p.started_at, p.total_rows, r.rule_id, r.rule_type, r.column_name, r.status,
       r.metric_value, t.n AS total_checks, t.p AS passed, (t.n - t.p) AS failed,
       CASE WHEN t.n > 0 THEN round_even(100.0 * t.p / t.n, 2) ELSE 0.0 END AS pass_rate
FROM rows r, pick p, tot t

-- Runs per type and status after keeping one row per run.
WITH r AS (
  SELECT run_id, run_type, upper(trim(status)) AS st,
         row_number() OVER (PARTITION BY run_id ORDER BY (upper(trim(status)) <> 'RUNNING') DESC,
                            finished_at DESC NULLS LAST, upper(trim(status)) DESC) AS rn
  FROM dq_runs)
SELECT run_type, st AS status, count(DISTINCT run_id) AS runs FROM r WHERE rn = 1 GROUP BY 1, 2

-- Per dataset and UTC day: finished validations, their checks and failures, pass rate and
-- mean profiled completeness.
WITH r AS (
  SELECT *, upper(trim(status)) AS st,
         row_number() OVER (PARTITION BY run_id ORDER BY (upper(trim(status)) <> 'RUNNING') DESC,
                            finished_at DESC NULLS LAST, upper(trim(status)) DESC) AS rn
  FROM dq_runs),
cur AS (SELECT run_id, dataset_name, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day,
               upper(trim(run_type)) = 'VALIDATION' AND st NOT IN ('RUNNING', 'SKIPPED') AS counted
        FROM r WHERE rn = 1),
res AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE status IS DISTINCT FROM 'Success') AS nf
        FROM (SELECT DISTINCT * FROM dq_constraint_results) GROUP BY run_id),
rd AS (SELECT cur.dataset_name, cur.day, count(*) FILTER (WHERE counted) AS validations,
              coalesce(sum(res.n) FILTER (WHERE counted), 0) AS checks,
              coalesce(sum(res.nf) FILTER (WHERE counted), 0) AS failed
       FROM cur LEFT JOIN res ON res.run_id = cur.run_id GROUP BY 1, 2),
md AS (SELECT dataset_name, CAST(run_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              avg(metric_value) AS mean_completeness
       FROM dq_profiling_metrics WHERE lower(metric_name) = 'completeness' GROUP BY 1, 2),
days AS (SELECT dataset_name, CAST(run_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM dq_profiling_metrics
         UNION SELECT dataset_name, day FROM cur)
SELECT d.dataset_name, d.day, coalesce(rd.validations, 0)::BIGINT AS validations,
       coalesce(rd.checks, 0)::BIGINT AS checks, coalesce(rd.failed, 0)::BIGINT AS failed,
       CASE WHEN coalesce(rd.checks, 0) > 0
            THEN round_even(100.0 * (rd.checks - rd.failed) / rd.checks, 2) END AS pass_rate,
       md.mean_completeness
FROM days d LEFT JOIN rd ON rd.dataset_name = d.dataset_name AND rd.day = d.day
LEFT JOIN md ON md.dataset_name = d.dataset_name AND md.day = d.day

-- Candidate rules per dataset from its latest profile; a metric stored twice with different
-- values (NULL counting as a value) is ambiguous and its suggestion is skipped.
WITH latest AS (
  SELECT m.* FROM dq_profiling_metrics m
  JOIN (SELECT dataset_name, max(run_ts) AS ts FROM dq_profiling_metrics GROUP BY 1) l
    ON l.dataset_name = m.dataset_name AND l.ts = m.run_ts),
per AS (
  SELECT dataset_name, column_name, lower(metric_name) AS m,
         (count(*) FILTER (WHERE metric_value IS NULL) = 0 AND min(metric_value) = max(metric_value))
           OR count(*) FILTER (WHERE metric_value IS NULL) = count(*) AS ok,
         min(metric_value) AS v
  FROM latest GROUP BY 1, 2, 3),
wide AS (
  SELECT dataset_name, column_name,
         max(v) FILTER (WHERE m = 'completeness' AND ok) AS comp,
         coalesce(bool_and(ok) FILTER (WHERE m = 'completeness'), false) AS comp_ok,
         max(v) FILTER (WHERE m = 'minimum' AND ok) AS lo,
         coalesce(bool_and(ok) FILTER (WHERE m = 'minimum'), false) AS lo_ok,
         max(v) FILTER (WHERE m = 'maximum' AND ok) AS hi,
         coalesce(bool_and(ok) FILTER (WHERE m = 'maximum'), false) AS hi_ok,
         max(v) FILTER (WHERE m = 'approxcountdistinct' AND ok) AS nd,
         coalesce(bool_and(ok) FILTER (WHERE m = 'approxcountdistinct'), false) AS nd_ok,
         max(v) FILTER (WHERE m = 'size' AND ok) AS size,
         coalesce(bool_and(ok) FILTER (WHERE m = 'size'), false) AS size_ok
  FROM per GROUP BY 1, 2),
sizes AS (SELECT dataset_name, size AS tsize, size_ok AS tsize_ok FROM wide WHERE column_name = '*'),
cols AS (SELECT w.*, s.tsize, s.tsize_ok FROM wide w LEFT JOIN sizes s USING (dataset_name)
         WHERE w.column_name <> '*')
SELECT dataset_name, 'COMPLETENESS' AS rule_type, column_name,
       floor(round(comp * 100, 6)) / 100 AS threshold, NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value, printf('observed completeness %.4f', comp) AS explanation
FROM cols WHERE comp_ok AND comp IS NOT NULL AND NOT isnan(comp)
UNION ALL
SELECT dataset_name, 'RANGE', column_name, NULL, lo, hi, 'observed minimum and maximum'
FROM cols WHERE lo_ok AND hi_ok AND lo IS NOT NULL AND hi IS NOT NULL
  AND NOT isnan(lo) AND NOT isnan(hi)
UNION ALL
SELECT dataset_name, 'UNIQUENESS', column_name, NULL, NULL, NULL,
       'complete column with a distinct value per row'
FROM cols WHERE comp_ok AND nd_ok AND coalesce(tsize_ok, false) AND comp = 1.0
  AND nd >= 0.99 * tsize
UNION ALL
SELECT dataset_name, 'SIZE_GREATER_THAN', '*', 0.0, NULL, NULL, 'table is not empty'
FROM sizes WHERE tsize_ok AND tsize > 0

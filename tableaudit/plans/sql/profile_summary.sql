-- Per column of each latest profile: inferred type, non-null percent, distinct estimate, notes.
WITH latest AS (
  SELECT m.* FROM dq_profiling_metrics m
  JOIN (SELECT dataset_name, max(run_ts) AS ts FROM dq_profiling_metrics GROUP BY 1) l
    ON l.dataset_name = m.dataset_name AND l.ts = m.run_ts
  WHERE m.column_name <> '*'),
w AS (
  SELECT dataset_name, column_name,
         coalesce(max(metric_value) FILTER (WHERE lower(metric_name) = 'histogram.abs.string'), 0) AS s,
         coalesce(max(metric_value) FILTER (WHERE lower(metric_name) = 'histogram.abs.integral'), 0) AS i,
         coalesce(max(metric_value) FILTER (WHERE lower(metric_name) = 'histogram.abs.fractional'), 0) AS f,
         coalesce(max(metric_value) FILTER (WHERE lower(metric_name) = 'histogram.abs.boolean'), 0) AS b,
         max(metric_value) FILTER (WHERE lower(metric_name) = 'completeness') AS comp,
         max(metric_value) FILTER (WHERE lower(metric_name) = 'approxcountdistinct') AS nd
  FROM latest GROUP BY 1, 2),
x AS (SELECT *, greatest(s, i, f, b) AS top, round_even(comp * 100, 2) AS pct FROM w)
SELECT dataset_name, column_name,
       CASE WHEN top <= 0 THEN 'Unknown' WHEN s = top THEN 'String' WHEN i = top THEN 'Integral'
            WHEN f = top THEN 'Fractional' ELSE 'Boolean' END AS inferred_type,
       pct AS non_null_pct, nd AS approx_distinct,
       concat_ws(', ',
         CASE WHEN pct >= 99 THEN 'almost always present' WHEN pct >= 95 THEN 'mostly present'
              WHEN pct >= 80 THEN 'some missing values' ELSE 'many missing values' END,
         CASE WHEN nd <= 10 THEN 'small set of categories' WHEN nd <= 100 THEN 'moderate variety'
              ELSE 'high cardinality' END) AS notes
FROM x

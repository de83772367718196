-- Looser rules for the failed constraints (with a metric) of FACT_SALES's latest run that
-- has results: completeness thresholds and range or extreme bounds move to the metric.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (upper(trim(status)) <> 'RUNNING') DESC,
                               finished_at DESC NULLS LAST, upper(trim(status)) DESC) AS rn
  FROM dq_runs),
pick AS (SELECT run_id FROM (
  SELECT run_id, row_number() OVER (PARTITION BY dataset_name ORDER BY started_at DESC, run_id DESC) AS k
  FROM r WHERE rn = 1 AND dataset_name = 'FACT_SALES'
    AND run_id IN (SELECT run_id FROM dq_constraint_results)) WHERE k = 1),
failed AS (SELECT DISTINCT c.rule_id AS "constraint", c.metric_value FROM dq_constraint_results c
           WHERE c.run_id IN (SELECT run_id FROM pick)
             AND c.status IS DISTINCT FROM 'Success' AND c.metric_value IS NOT NULL),
norm AS (SELECT * FROM (
WITH n AS (
  SELECT *,
         CASE lower(trim(rule_type))
           WHEN 'completeness' THEN 'COMPLETENESS' WHEN 'completeness_threshold' THEN 'COMPLETENESS'
           WHEN 'not_null' THEN 'COMPLETENESS' WHEN 'uniqueness' THEN 'UNIQUENESS'
           WHEN 'is_unique' THEN 'UNIQUENESS' WHEN 'unique' THEN 'UNIQUENESS'
           WHEN 'pattern' THEN 'PATTERN' WHEN 'regex' THEN 'PATTERN' WHEN 'domain' THEN 'DOMAIN'
           WHEN 'in_set' THEN 'DOMAIN' WHEN 'range' THEN 'RANGE' WHEN 'min_value' THEN 'MIN_VALUE'
           WHEN 'max_value' THEN 'MAX_VALUE' WHEN 'non_negative' THEN 'NON_NEGATIVE'
           WHEN 'size_greater_than' THEN 'SIZE_GREATER_THAN'
           WHEN 'greater_or_equal' THEN 'GREATER_OR_EQUAL' WHEN 'less_or_equal' THEN 'LESS_OR_EQUAL'
           WHEN 'foreign_key' THEN 'FOREIGN_KEY' END AS t
  FROM dq_rules)
SELECT rule_id, ruleset_id, dataset_name, t AS rule_type, trim(column_name) AS column_name,
       CASE lower(trim(level)) WHEN 'error' THEN 'ERROR' WHEN 'warn' THEN 'WARNING'
            WHEN 'warning' THEN 'WARNING' WHEN 'info' THEN 'INFO' ELSE 'WARNING' END AS level,
       CASE WHEN isnan(threshold) OR isinf(threshold) THEN NULL ELSE threshold END AS threshold,
       CASE WHEN isnan(min_value) OR isinf(min_value) THEN NULL ELSE min_value END AS min_value,
       CASE WHEN isnan(max_value) OR isinf(max_value) THEN NULL ELSE max_value END AS max_value,
       CASE WHEN json_valid(allowed_values) AND json_type(allowed_values) = 'ARRAY'
            THEN json_extract_string(allowed_values, '$[*]') END AS allowed_values,
       CASE WHEN json_valid(params_json) AND json_type(params_json) = 'OBJECT'
            THEN map_from_entries(list_transform(json_keys(params_json),
                   lambda k: {'key': k, 'value': json_extract_string(params_json, '$."' || k || '"')}))
       END AS params,
       t IS NOT NULL AS accepted
FROM n
)),
j AS (SELECT f."constraint", f.metric_value AS m, k.* FROM failed f
      JOIN norm k ON k.rule_id = regexp_replace(f."constraint", '_(min|max)$', ''))
SELECT rule_id, "constraint", rule_type, column_name,
       CASE WHEN rule_type = 'COMPLETENESS' THEN m ELSE threshold END AS new_threshold,
       CASE WHEN (rule_type = 'RANGE' AND "constraint" LIKE '%\_min' ESCAPE '\')
                 OR rule_type = 'MIN_VALUE' THEN least(coalesce(min_value, m), m)
            ELSE min_value END AS new_min,
       CASE WHEN (rule_type = 'RANGE' AND "constraint" LIKE '%\_max' ESCAPE '\')
                 OR rule_type = 'MAX_VALUE' THEN greatest(coalesce(max_value, m), m)
            ELSE max_value END AS new_max
FROM j
WHERE rule_type = 'COMPLETENESS' OR rule_type IN ('MIN_VALUE', 'MAX_VALUE')
   OR (rule_type = 'RANGE' AND ("constraint" LIKE '%\_min' ESCAPE '\'
                                OR "constraint" LIKE '%\_max' ESCAPE '\'))

-- Per dataset: accepted rules of its other rulesets whose content (NULLs equal) its
-- '<dataset>__DEFAULT' ruleset lacks, one per content (earliest created_at, NULL last,
-- then smallest rule_id), under the default ruleset's id.
WITH norm AS (SELECT * FROM (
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
       t IS NOT NULL AS accepted, created_at
FROM n
)),
acc AS (SELECT *, upper(column_name) AS cu, list_sort(allowed_values) AS av FROM norm
        WHERE accepted),
existing AS (SELECT * FROM acc WHERE ruleset_id = dataset_name || '__DEFAULT'),
cand AS (
  SELECT *, row_number() OVER (
    PARTITION BY dataset_name, rule_type, cu, level, threshold, av, min_value, max_value
    ORDER BY created_at ASC NULLS LAST, rule_id) AS rn
  FROM acc WHERE ruleset_id <> dataset_name || '__DEFAULT')
SELECT c.rule_id, c.dataset_name || '__DEFAULT' AS ruleset_id, c.dataset_name, c.rule_type,
       c.column_name, c.level, c.threshold, c.min_value, c.max_value, c.allowed_values,
       c.params
FROM cand c
WHERE c.rn = 1 AND NOT EXISTS (
  SELECT 1 FROM existing e
  WHERE e.dataset_name = c.dataset_name AND e.rule_type IS NOT DISTINCT FROM c.rule_type
    AND e.cu IS NOT DISTINCT FROM c.cu AND e.level IS NOT DISTINCT FROM c.level
    AND e.threshold IS NOT DISTINCT FROM c.threshold AND e.av IS NOT DISTINCT FROM c.av
    AND e.min_value IS NOT DISTINCT FROM c.min_value
    AND e.max_value IS NOT DISTINCT FROM c.max_value)

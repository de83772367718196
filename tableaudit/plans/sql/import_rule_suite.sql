-- Accepted rules with one row per dataset and rule content (NULLs equal); among equal
-- content the earliest created_at (NULL last), then the smallest rule_id, is kept.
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
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY dataset_name, rule_type, upper(column_name), level, threshold,
                 list_sort(allowed_values), min_value, max_value
    ORDER BY created_at ASC NULLS LAST, rule_id) AS rn
  FROM norm WHERE accepted)
SELECT rule_id, ruleset_id, dataset_name, rule_type, column_name, level, threshold,
       min_value, max_value, allowed_values, params
FROM ranked WHERE rn = 1

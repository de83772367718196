-- Per column of each existing dataset table (plus '*' for table rules): accepted rules of
-- the active ruleset naming it, their sorted types and whether it is covered. Written for
-- the four star tables, whose columns DuckDB lists from the files.
WITH chosen AS (
  SELECT ruleset_id FROM (
    SELECT ruleset_id, row_number() OVER (PARTITION BY dataset_name
                                          ORDER BY version DESC, ruleset_id DESC) AS rn
    FROM dq_rulesets WHERE is_active = true) WHERE rn = 1),
norm AS (
  SELECT dataset_name, coalesce(lower(trim(column_name)), '*') AS c,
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
  FROM dq_rules WHERE ruleset_id IN (SELECT ruleset_id FROM chosen)),
per AS (SELECT dataset_name, c, count(*) AS rules, list_sort(list(DISTINCT t)) AS types
        FROM norm WHERE t IS NOT NULL GROUP BY 1, 2),
cols AS (
  SELECT d.dataset_name, x.column_name
  FROM dq_datasets d
  JOIN (SELECT 'fact_sales' AS o, column_name FROM (DESCRIBE fact_sales)
        UNION ALL SELECT 'dim_customers', column_name FROM (DESCRIBE dim_customers)
        UNION ALL SELECT 'dim_products', column_name FROM (DESCRIBE dim_products)
        UNION ALL SELECT 'dim_stores', column_name FROM (DESCRIBE dim_stores)
        UNION ALL SELECT o, '*' FROM (VALUES ('fact_sales'), ('dim_customers'), ('dim_products'),
                                             ('dim_stores')) v(o)) x
    ON x.o = d.object_name)
SELECT cols.dataset_name, cols.column_name, coalesce(per.rules, 0)::BIGINT AS rules,
       coalesce(per.types, []::VARCHAR[]) AS rule_types, coalesce(per.rules, 0) > 0 AS covered
FROM cols LEFT JOIN per ON per.dataset_name = cols.dataset_name AND per.c = lower(cols.column_name)

-- Stored outcomes with the catalog rule's type and column (UNKNOWN when unmatched).
SELECT c.run_id, c.rule_id,
       CASE WHEN r.rule_id IS NULL THEN 'UNKNOWN' ELSE coalesce(upper(trim(r.rule_type)), 'UNKNOWN') END
         AS rule_type,
       CASE WHEN r.rule_id IS NULL THEN c.column_name ELSE r.column_name END AS column_name,
       c.status, c.metric_name, c.metric_value, c.created_at
FROM dq_constraint_results c
LEFT JOIN dq_rules r ON r.rule_id = regexp_replace(c.rule_id, '_(min|max)$', '')

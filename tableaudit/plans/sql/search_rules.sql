-- Rules of datasets whose name or table contains 'sales', active rulesets and newest first.
SELECT s.dataset_name, d.object_name, s.ruleset_id, s.version, s.is_active, r.rule_id,
       r.rule_type, r.column_name, r.level, r.created_at
FROM dq_rules r
JOIN dq_rulesets s ON s.ruleset_id = r.ruleset_id AND s.dataset_name = r.dataset_name
JOIN dq_datasets d ON d.dataset_name = s.dataset_name
WHERE lower(s.dataset_name) LIKE '%sales%' OR lower(d.object_name) LIKE '%sales%'
ORDER BY coalesce(s.is_active, false) DESC, s.version DESC NULLS LAST,
         r.created_at DESC NULLS LAST, r.rule_id

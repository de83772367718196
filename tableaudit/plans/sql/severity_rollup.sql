-- One check per run and normalized severity level.
WITH res AS (SELECT DISTINCT * FROM dq_constraint_results),
lv AS (
  SELECT res.run_id, res.status,
         CASE lower(trim(k.level)) WHEN 'error' THEN 'ERROR' WHEN 'warn' THEN 'WARNING'
              WHEN 'warning' THEN 'WARNING' WHEN 'info' THEN 'INFO' ELSE 'WARNING' END AS level
  FROM res LEFT JOIN dq_rules k ON k.rule_id = regexp_replace(res.rule_id, '_(min|max)$', '')),
names AS (SELECT run_id, max(dataset_name) AS dataset_name FROM dq_runs GROUP BY run_id),
g AS (SELECT run_id, level, count(*) AS constraints,
             count(*) FILTER (WHERE status IS DISTINCT FROM 'Success') AS failed
      FROM lv GROUP BY run_id, level)
SELECT g.run_id, g.level, n.dataset_name,
       concat_ws('-', n.dataset_name, g.level, 'constraints') AS check_name,
       g.constraints, g.failed,
       CASE WHEN g.failed > 0 THEN g.level ELSE 'Success' END AS status
FROM g LEFT JOIN names n ON n.run_id = g.run_id

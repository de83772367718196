SELECT s.day, s.sales, s.largest_sale, count(DISTINCT (o.run_id, o.rule_id)) FILTER (o.run_id IS NOT NULL) AS checks,
       count(DISTINCT (o.run_id, o.rule_id)) FILTER (o.status <> 'Success') AS failed,
       count(DISTINCT k.column_name) FILTER (o.status <> 'Success') AS failing_columns
FROM (SELECT sale_timestamp::DATE AS day, count(*) AS sales, max(total_amount) AS largest_sale
      FROM fact_sales WHERE sale_timestamp IS NOT NULL GROUP BY 1) s
LEFT JOIN dq_runs r ON r.started_at::DATE = s.day AND r.dataset_name = 'FACT_SALES' AND upper(trim(r.status)) <> 'RUNNING'
LEFT JOIN dq_constraint_results o ON o.run_id = r.run_id
LEFT JOIN dq_rules k ON k.rule_id = regexp_replace(o.rule_id, '_(min|max)$', '')
GROUP BY s.day, s.sales, s.largest_sale

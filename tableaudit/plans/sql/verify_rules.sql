-- The default four rules on fact_sales, one outcome per constraint with its message.
WITH u AS (SELECT sale_id, count(*) AS n FROM fact_sales WHERE sale_id IS NOT NULL GROUP BY 1),
m AS (
  SELECT 'r1' AS rule_id, 'r1' AS c, 'COMPLETENESS' AS t, 'customer_id' AS col,
         'Completeness' AS metric, count(customer_id)::DOUBLE / nullif(count(*), 0) AS v,
         count(customer_id)::DOUBLE / nullif(count(*), 0) >= 1.0 AS ok FROM fact_sales
  UNION ALL
  SELECT 'r2', 'r2', 'UNIQUENESS', 'sale_id', 'Uniqueness',
         sum(CASE WHEN n = 1 THEN n ELSE 0 END)::DOUBLE / nullif(sum(n), 0),
         sum(CASE WHEN n = 1 THEN n ELSE 0 END)::DOUBLE / nullif(sum(n), 0) = 1 FROM u
  UNION ALL
  SELECT 'r3', 'r3_min', 'RANGE', 'total_amount', 'Minimum', min(total_amount),
         min(total_amount) >= 0 FROM fact_sales
  UNION ALL
  SELECT 'r3', 'r3_max', 'RANGE', 'total_amount', 'Maximum', max(total_amount),
         max(total_amount) <= 450000 FROM fact_sales
  UNION ALL
  SELECT 'r4', 'r4', 'DOMAIN', 'payment_method', 'Compliance',
         count(*) FILTER (WHERE payment_method IS NULL
                          OR payment_method IN ('CARD', 'UPI', 'CASH', 'WALLET'))::DOUBLE
           / nullif(count(*), 0),
         count(*) FILTER (WHERE payment_method IS NULL
                          OR payment_method IN ('CARD', 'UPI', 'CASH', 'WALLET')) = count(*)
  FROM fact_sales)
SELECT rule_id, c AS "constraint", t AS rule_type, col AS column_name, metric AS metric_name,
       v AS metric_value, CASE WHEN coalesce(ok, false) THEN 'Success' ELSE 'Failure' END AS status,
       CASE WHEN coalesce(ok, false) THEN ''
            ELSE 'Value: ' || coalesce(CAST(v AS VARCHAR), 'null')
                 || ' does not meet the constraint requirement!' END AS message
FROM m

-- Minimum and maximum of total_amount against [0, 100000]; NaN is the greatest value.
WITH m AS (SELECT min(total_amount) AS lo, max(total_amount) AS hi FROM fact_sales)
SELECT 'fact_sales_amount_range_min' AS "constraint", 'total_amount' AS column_name,
       'Minimum' AS metric_name, lo AS metric_value,
       CASE WHEN lo >= 0 THEN 'Success' ELSE 'Failure' END AS status FROM m
UNION ALL
SELECT 'fact_sales_amount_range_max', 'total_amount', 'Maximum', hi,
       CASE WHEN hi <= 100000 THEN 'Success' ELSE 'Failure' END FROM m

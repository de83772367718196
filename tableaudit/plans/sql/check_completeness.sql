-- Non-null fraction against a threshold, per constraint.
WITH m AS (
  SELECT 'fact_sales_customer_not_null' AS c, 'customer_id' AS col,
         count(customer_id)::DOUBLE / nullif(count(*), 0) AS v, 1.0 AS t FROM fact_sales
  UNION ALL
  SELECT 'dim_customers_email_not_null', 'email',
         count(email)::DOUBLE / nullif(count(*), 0), 0.95 FROM dim_customers)
SELECT c AS "constraint", col AS column_name, 'Completeness' AS metric_name, v AS metric_value,
       CASE WHEN v >= t THEN 'Success' ELSE 'Failure' END AS status
FROM m

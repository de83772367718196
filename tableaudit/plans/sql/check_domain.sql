-- Share of rows that are NULL or exactly one of the allowed values.
WITH m AS (
  SELECT 'fact_sales_payment_method_in_set' AS c, 'payment_method' AS col,
         count(*) FILTER (WHERE payment_method IS NULL
                          OR payment_method IN ('CARD', 'UPI', 'CASH', 'WALLET'))::DOUBLE
           / nullif(count(*), 0) AS v FROM fact_sales
  UNION ALL
  SELECT 'fact_sales_status_in_set', 'status',
         count(*) FILTER (WHERE status IS NULL OR status IN ('SUCCESS', 'PENDING', 'FAILED'))::DOUBLE
           / nullif(count(*), 0) FROM fact_sales
  UNION ALL
  SELECT 'dim_customers_country_in_set', 'country',
         count(*) FILTER (WHERE country IS NULL
                          OR country IN ('IN', 'US', 'UK', 'DE', 'FR', 'SG'))::DOUBLE
           / nullif(count(*), 0) FROM dim_customers)
SELECT c AS "constraint", col AS column_name, 'Compliance' AS metric_name, v AS metric_value,
       CASE WHEN v = 1 THEN 'Success' ELSE 'Failure' END AS status FROM m

-- Share of sales whose key is non-null and present in the dimension.
WITH m AS (
  SELECT 'fk_fact_sales_customer' AS c, 'customer_id' AS col,
         count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM dim_customers))::DOUBLE
           / nullif(count(*), 0) AS v FROM fact_sales
  UNION ALL
  SELECT 'fk_fact_sales_product', 'product_id',
         count(*) FILTER (WHERE product_id IN (SELECT product_id FROM dim_products))::DOUBLE
           / nullif(count(*), 0) FROM fact_sales
  UNION ALL
  SELECT 'fk_fact_sales_store', 'store_id',
         count(*) FILTER (WHERE store_id IN (SELECT store_id FROM dim_stores))::DOUBLE
           / nullif(count(*), 0) FROM fact_sales)
SELECT c AS "constraint", col AS column_name, 'ReferentialIntegrity' AS metric_name,
       v AS metric_value, CASE WHEN v = 1 THEN 'Success' ELSE 'Failure' END AS status FROM m

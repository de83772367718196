-- Share of rows whose non-null key occurs exactly once.
WITH f AS (SELECT sale_id AS k, count(*) AS n FROM fact_sales WHERE sale_id IS NOT NULL GROUP BY 1),
     c AS (SELECT customer_id AS k, count(*) AS n FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 1),
     p AS (SELECT product_id AS k, count(*) AS n FROM dim_products WHERE product_id IS NOT NULL GROUP BY 1),
     m AS (
  SELECT 'fact_sales_pk_unique' AS c, 'sale_id' AS col,
         sum(CASE WHEN n = 1 THEN n ELSE 0 END)::DOUBLE / nullif(sum(n), 0) AS v FROM f
  UNION ALL SELECT 'dim_customers_pk_unique', 'customer_id',
         sum(CASE WHEN n = 1 THEN n ELSE 0 END)::DOUBLE / nullif(sum(n), 0) FROM c
  UNION ALL SELECT 'dim_products_pk_unique', 'product_id',
         sum(CASE WHEN n = 1 THEN n ELSE 0 END)::DOUBLE / nullif(sum(n), 0) FROM p)
SELECT c AS "constraint", col AS column_name, 'Uniqueness' AS metric_name, v AS metric_value,
       CASE WHEN v = 1 THEN 'Success' ELSE 'Failure' END AS status
FROM m

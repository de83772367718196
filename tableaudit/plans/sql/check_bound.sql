-- Share of rows that are NULL or at least the threshold.
WITH m AS (
  SELECT 'fact_sales_quantity_non_negative' AS c, 'quantity' AS col,
         count(*) FILTER (WHERE quantity IS NULL OR quantity >= 0)::DOUBLE / nullif(count(*), 0) AS v
  FROM fact_sales
  UNION ALL
  SELECT 'fact_sales_total_amount_non_negative', 'total_amount',
         count(*) FILTER (WHERE total_amount IS NULL OR total_amount >= 0)::DOUBLE / nullif(count(*), 0)
  FROM fact_sales
  UNION ALL
  SELECT 'dim_products_base_price_non_negative', 'base_price',
         count(*) FILTER (WHERE base_price IS NULL OR base_price >= 0)::DOUBLE / nullif(count(*), 0)
  FROM dim_products)
SELECT c AS "constraint", col AS column_name, 'Compliance' AS metric_name, v AS metric_value,
       CASE WHEN v = 1 THEN 'Success' ELSE 'Failure' END AS status FROM m

-- Rows, distinct non-null keys, NULL keys and repeated keys per star table.
WITH k AS (
  SELECT 'fact_sales' AS t, 'sale_id' AS kc, sale_id AS k, count(*) AS n FROM fact_sales GROUP BY sale_id
  UNION ALL SELECT 'dim_customers', 'customer_id', customer_id, count(*) FROM dim_customers GROUP BY customer_id
  UNION ALL SELECT 'dim_products', 'product_id', product_id, count(*) FROM dim_products GROUP BY product_id
  UNION ALL SELECT 'dim_stores', 'store_id', store_id, count(*) FROM dim_stores GROUP BY store_id)
SELECT t AS table_name, kc AS key_column, sum(n)::BIGINT AS rows,
       count(k)::BIGINT AS distinct_keys,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1)::BIGINT AS repeated_keys
FROM k GROUP BY t, kc

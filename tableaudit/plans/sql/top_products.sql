-- Top 10 products by summed amount over the 30 days ending 2025-12-31 (UTC).
WITH s AS (
  SELECT product_id, sum(total_amount) AS total FROM fact_sales
  WHERE sale_timestamp >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
    AND sale_timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND product_id IS NOT NULL
  GROUP BY product_id HAVING sum(total_amount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY s.total DESC, s.product_id) AS INTEGER) AS rank,
       s.product_id, p.product_name, p.category, s.total
FROM s JOIN dim_products p ON p.product_id = s.product_id
ORDER BY s.total DESC, s.product_id LIMIT 10

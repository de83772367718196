WITH cells AS (
  SELECT 'fact_sales' AS t, u.* FROM fact_sales, LATERAL (VALUES
    ('sale_id', 'n', sale_id::VARCHAR), ('customer_id', 'n', customer_id::VARCHAR), ('store_id', 'n', store_id::VARCHAR),
    ('product_id', 'n', product_id::VARCHAR), ('quantity', 'n', quantity::VARCHAR), ('ingested_at_ms', 'n', ingested_at_ms::VARCHAR),
    ('payment_method', 's', payment_method), ('channel', 's', channel), ('status', 's', status), ('currency', 's', currency),
    ('remarks', 's', remarks)) u(c, kind, v)
  UNION ALL
  SELECT 'dim_customers', u.* FROM dim_customers, LATERAL (VALUES
    ('customer_id', 'n', customer_id::VARCHAR), ('first_name', 's', first_name), ('last_name', 's', last_name), ('email', 's', email),
    ('country', 's', country), ('segment', 's', segment)) u(c, kind, v)
  UNION ALL
  SELECT 'dim_products', u.* FROM dim_products, LATERAL (VALUES
    ('product_id', 'n', product_id::VARCHAR), ('product_name', 's', product_name), ('category', 's', category),
    ('subcategory', 's', subcategory)) u(c, kind, v)
  UNION ALL
  SELECT 'dim_stores', u.* FROM dim_stores, LATERAL (VALUES
    ('store_id', 'n', store_id::VARCHAR), ('is_online', 'n', is_online::VARCHAR), ('store_name', 's', store_name), ('region', 's', region),
    ('city', 's', city), ('country', 's', country)) u(c, kind, v)
), counted AS (
  SELECT t, c, kind, v, count(*) AS n FROM cells GROUP BY ALL
), columns_ AS (
  SELECT t, c, count(v) AS distinct_values, sum(n) AS all_rows FROM counted GROUP BY ALL
), pairs AS (
  SELECT a.t AS ct, a.c AS cc, b.t AS pt, b.c AS pc, count(*) AS shared, sum(a.n) AS matched
  FROM counted a JOIN counted b ON a.kind = b.kind AND a.v = b.v AND a.t <> b.t GROUP BY ALL
)
SELECT ct AS child_table, cc AS child_column, pt AS parent_table, pc AS parent_column, x.distinct_values AS child_values,
       y.distinct_values AS parent_values, shared AS shared_values, matched::DOUBLE / x.all_rows AS integrity
FROM pairs JOIN columns_ x ON x.t = ct AND x.c = cc JOIN columns_ y ON y.t = pt AND y.c = pc

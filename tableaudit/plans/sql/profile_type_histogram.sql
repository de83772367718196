-- Values per content class of every fact_sales column, as counts and shares of all rows.
-- Text is classed by pattern; other columns by their type; NULL is Unknown.
WITH n AS (SELECT count(*)::DOUBLE AS rows FROM fact_sales),
txt AS (UNPIVOT (SELECT payment_method, channel, status, currency, remarks FROM fact_sales)
        ON COLUMNS(*) INTO NAME column_name VALUE v),
txt_counts AS (
  SELECT column_name,
         count(*) FILTER (WHERE regexp_matches(v, '^[+-]?\d+$')) AS i,
         count(*) FILTER (WHERE NOT regexp_matches(v, '^[+-]?\d+$')
                          AND regexp_matches(v, '^[+-]?(\d+\.\d*|\.\d+|\d+)([eE][+-]?\d+)?$')) AS f,
         count(*) FILTER (WHERE v IN ('true', 'false')) AS b,
         count(v) AS nn
  FROM txt GROUP BY column_name),
typed AS (
  SELECT 'sale_id' AS column_name, 'Integral' AS k, count(sale_id) AS nn FROM fact_sales
  UNION ALL SELECT 'customer_id', 'Integral', count(customer_id) FROM fact_sales
  UNION ALL SELECT 'store_id', 'Integral', count(store_id) FROM fact_sales
  UNION ALL SELECT 'product_id', 'Integral', count(product_id) FROM fact_sales
  UNION ALL SELECT 'quantity', 'Integral', count(quantity) FROM fact_sales
  UNION ALL SELECT 'ingested_at_ms', 'Integral', count(ingested_at_ms) FROM fact_sales
  UNION ALL SELECT 'unit_price', 'Fractional', count(unit_price) FROM fact_sales
  UNION ALL SELECT 'total_amount', 'Fractional', count(total_amount) FROM fact_sales
  UNION ALL SELECT 'sale_timestamp', 'String', count(sale_timestamp) FROM fact_sales),
classes AS (
  SELECT column_name, 'String' AS k, nn - i - f - b AS c FROM txt_counts
  UNION ALL SELECT column_name, 'Integral', i FROM txt_counts
  UNION ALL SELECT column_name, 'Fractional', f FROM txt_counts
  UNION ALL SELECT column_name, 'Boolean', b FROM txt_counts
  UNION ALL SELECT column_name, 'Unknown', (SELECT rows FROM n) - nn FROM txt_counts
  UNION ALL SELECT t.column_name, k2.k, CASE WHEN t.k = k2.k THEN t.nn ELSE 0 END
  FROM typed t, (VALUES ('String'), ('Integral'), ('Fractional'), ('Boolean')) k2(k)
  UNION ALL SELECT column_name, 'Unknown', (SELECT rows FROM n) - nn FROM typed)
SELECT column_name, 'Histogram.abs.' || k AS metric_name, c::DOUBLE AS metric_value FROM classes
UNION ALL
SELECT column_name, 'Histogram.ratio.' || k, c / (SELECT rows FROM n) FROM classes

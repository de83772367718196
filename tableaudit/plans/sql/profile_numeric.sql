-- Minimum, maximum and mean of every numeric fact_sales column, as doubles.
WITH cols(c) AS (VALUES ('sale_id'), ('customer_id'), ('store_id'), ('product_id'), ('quantity'),
                        ('unit_price'), ('total_amount'), ('ingested_at_ms')),
long AS (UNPIVOT (SELECT sale_id::DOUBLE AS sale_id, customer_id::DOUBLE AS customer_id,
                         store_id::DOUBLE AS store_id, product_id::DOUBLE AS product_id,
                         quantity::DOUBLE AS quantity, unit_price, total_amount,
                         ingested_at_ms::DOUBLE AS ingested_at_ms FROM fact_sales)
         ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, m AS metric_name,
       CASE m WHEN 'Minimum' THEN min(v) WHEN 'Maximum' THEN max(v) ELSE avg(v) END AS metric_value
FROM long, (VALUES ('Minimum'), ('Maximum'), ('Mean')) t(m)
GROUP BY column_name, m

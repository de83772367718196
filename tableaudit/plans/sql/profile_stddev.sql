-- Population standard deviation of every numeric fact_sales column.
WITH long AS (UNPIVOT (SELECT sale_id::DOUBLE AS sale_id, customer_id::DOUBLE AS customer_id,
                              store_id::DOUBLE AS store_id, product_id::DOUBLE AS product_id,
                              quantity::DOUBLE AS quantity, unit_price, total_amount,
                              ingested_at_ms::DOUBLE AS ingested_at_ms FROM fact_sales)
              ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, 'StandardDeviation' AS metric_name, stddev_pop(v) AS metric_value
FROM long GROUP BY column_name

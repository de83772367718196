-- Exact distinct non-null values of every fact_sales column.
SELECT column_name, 'CountDistinct' AS metric_name, metric_value FROM (UNPIVOT (
  SELECT count(DISTINCT sale_id)::DOUBLE AS sale_id, count(DISTINCT customer_id)::DOUBLE AS customer_id,
         count(DISTINCT store_id)::DOUBLE AS store_id, count(DISTINCT product_id)::DOUBLE AS product_id,
         count(DISTINCT sale_timestamp)::DOUBLE AS sale_timestamp,
         count(DISTINCT quantity)::DOUBLE AS quantity, count(DISTINCT unit_price)::DOUBLE AS unit_price,
         count(DISTINCT total_amount)::DOUBLE AS total_amount,
         count(DISTINCT payment_method)::DOUBLE AS payment_method,
         count(DISTINCT channel)::DOUBLE AS channel, count(DISTINCT status)::DOUBLE AS status,
         count(DISTINCT currency)::DOUBLE AS currency,
         count(DISTINCT ingested_at_ms)::DOUBLE AS ingested_at_ms,
         count(DISTINCT remarks)::DOUBLE AS remarks
  FROM fact_sales) ON COLUMNS(*) INTO NAME column_name VALUE metric_value)

-- Non-null fraction of every fact_sales column.
SELECT column_name, 'Completeness' AS metric_name, metric_value FROM (UNPIVOT (SELECT count(sale_id) / count(*) AS sale_id, count(customer_id) / count(*) AS customer_id,
         count(store_id) / count(*) AS store_id, count(product_id) / count(*) AS product_id,
         count(sale_timestamp) / count(*) AS sale_timestamp, count(quantity) / count(*) AS quantity,
         count(unit_price) / count(*) AS unit_price, count(total_amount) / count(*) AS total_amount,
         count(payment_method) / count(*) AS payment_method, count(channel) / count(*) AS channel,
         count(status) / count(*) AS status, count(currency) / count(*) AS currency,
         count(ingested_at_ms) / count(*) AS ingested_at_ms, count(remarks) / count(*) AS remarks
         FROM fact_sales)
ON COLUMNS(*) INTO NAME column_name VALUE metric_value)

-- fact_sales with the epoch-millisecond load time as a UTC timestamp.
SELECT sale_id, customer_id, store_id, product_id, sale_timestamp, quantity, unit_price,
       total_amount, payment_method, channel, status, currency,
       make_timestamptz(ingested_at_ms * 1000) AS ingested_at_ms, remarks
FROM fact_sales

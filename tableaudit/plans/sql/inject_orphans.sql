-- fact_sales with every foreign key of 2% of rows set past its dimension's greatest key.
WITH m AS (SELECT (SELECT max(customer_id) FROM dim_customers) AS mc,
                  (SELECT max(product_id) FROM dim_products) AS mp,
                  (SELECT max(store_id) FROM dim_stores) AS ms),
d AS (SELECT f.*, ('0x' || substr(md5('42:orphan:' || sale_id), 1, 8))::BIGINT / 4294967296.0 < 0.02 AS hit,
             1 + floor(1000 * ('0x' || substr(md5('42:orphan_key:' || sale_id), 1, 8))::BIGINT
                       / 4294967296.0)::BIGINT AS off
      FROM fact_sales f)
SELECT sale_id, CASE WHEN hit THEN m.mc + off ELSE customer_id END AS customer_id,
       CASE WHEN hit THEN m.ms + off ELSE store_id END AS store_id,
       CASE WHEN hit THEN m.mp + off ELSE product_id END AS product_id,
       sale_timestamp, quantity, unit_price, total_amount, payment_method, channel, status,
       currency, ingested_at_ms, remarks
FROM d, m

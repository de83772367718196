-- fact_sales with customer_id, payment_method and channel nulled where their own draw < 0.025.
SELECT sale_id,
       CASE WHEN ('0x' || substr(md5('42:null_customer_id:' || sale_id), 1, 8))::BIGINT / 4294967296.0 < 0.025
            THEN NULL ELSE customer_id END AS customer_id,
       store_id, product_id, sale_timestamp, quantity, unit_price, total_amount,
       CASE WHEN ('0x' || substr(md5('42:null_payment_method:' || sale_id), 1, 8))::BIGINT / 4294967296.0 < 0.025
            THEN NULL ELSE payment_method END AS payment_method,
       CASE WHEN ('0x' || substr(md5('42:null_channel:' || sale_id), 1, 8))::BIGINT / 4294967296.0 < 0.025
            THEN NULL ELSE channel END AS channel,
       status, currency, ingested_at_ms, remarks
FROM fact_sales

-- fact_sales with CRYPTO / UNKNOWN payment methods and the text 9999 as currency by their draws.
SELECT sale_id, customer_id, store_id, product_id, sale_timestamp, quantity, unit_price, total_amount,
       CASE WHEN ('0x' || substr(md5('42:bad_payment:' || sale_id), 1, 8))::BIGINT / 4294967296.0 < 0.01 THEN 'CRYPTO'
            WHEN ('0x' || substr(md5('42:bad_payment:' || sale_id), 1, 8))::BIGINT / 4294967296.0 < 0.015 THEN 'UNKNOWN'
            ELSE payment_method END AS payment_method,
       channel, status,
       CASE WHEN ('0x' || substr(md5('42:wrong_type:' || sale_id), 1, 8))::BIGINT / 4294967296.0 < 0.005 THEN '9999'
            ELSE currency END AS currency,
       ingested_at_ms, remarks
FROM fact_sales

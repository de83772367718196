-- fact_sales with very large (draw < 0.003) and very small (draw < 0.006) amounts.
SELECT sale_id, customer_id, store_id, product_id, sale_timestamp, quantity, unit_price,
       CASE WHEN ('0x' || substr(md5('42:outlier:' || sale_id), 1, 8))::BIGINT / 4294967296.0 < 0.003
              THEN round(100000 + 900000 * ('0x' || substr(md5('42:outlier_amount:' || sale_id), 1, 8))::BIGINT / 4294967296.0, 2)
            WHEN ('0x' || substr(md5('42:outlier:' || sale_id), 1, 8))::BIGINT / 4294967296.0 < 0.006
              THEN round(1 + 4 * ('0x' || substr(md5('42:outlier_amount:' || sale_id), 1, 8))::BIGINT / 4294967296.0, 2)
            ELSE total_amount END AS total_amount,
       payment_method, channel, status, currency, ingested_at_ms, remarks
FROM fact_sales

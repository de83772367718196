-- fact_sales with negative quantities (draw < 0.01) and totals scaled by 0.5 + u (draw < 0.03).
SELECT sale_id, customer_id, store_id, product_id, sale_timestamp,
       CASE WHEN ('0x' || substr(md5('42:neg_quantity:' || sale_id), 1, 8))::BIGINT / 4294967296.0 < 0.01
            THEN -abs(quantity) ELSE quantity END AS quantity,
       unit_price,
       CASE WHEN ('0x' || substr(md5('42:scale:' || sale_id), 1, 8))::BIGINT / 4294967296.0 < 0.03
            THEN round(total_amount * (0.5 + ('0x' || substr(md5('42:scale_factor:' || sale_id), 1, 8))::BIGINT
                                              / 4294967296.0), 2)
            ELSE total_amount END AS total_amount,
       payment_method, channel, status, currency, ingested_at_ms, remarks
FROM fact_sales

-- fact_sales with sale times moved to two spike days (same UTC time of day) or into the future.
WITH d AS (SELECT *, ('0x' || substr(md5('42:time:' || sale_id), 1, 8))::BIGINT / 4294967296.0 AS v,
                  ('0x' || substr(md5('42:future:' || sale_id), 1, 8))::BIGINT / 4294967296.0 AS w
           FROM fact_sales)
SELECT sale_id, customer_id, store_id, product_id,
       CASE WHEN v < 0.02 THEN TIMESTAMPTZ '2025-10-28 00:00:00+00'
                               + (sale_timestamp - date_trunc('day', sale_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')
            WHEN v < 0.03 THEN TIMESTAMPTZ '2025-07-20 00:00:00+00'
                               + (sale_timestamp - date_trunc('day', sale_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')
            WHEN v < 0.055 THEN sale_timestamp + to_days(CAST(1 + floor(365 * w) AS INTEGER))
            ELSE sale_timestamp END AS sale_timestamp,
       quantity, unit_price, total_amount, payment_method, channel, status, currency,
       ingested_at_ms, remarks
FROM d

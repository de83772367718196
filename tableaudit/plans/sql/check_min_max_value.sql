-- One-sided bounds on column extremes.
SELECT 'qty_min' AS "constraint", 'quantity' AS column_name, 'Minimum' AS metric_name,
       min(quantity)::DOUBLE AS metric_value,
       CASE WHEN min(quantity) >= 0 THEN 'Success' ELSE 'Failure' END AS status FROM fact_sales
UNION ALL
SELECT 'price_max', 'unit_price', 'Maximum', max(unit_price),
       CASE WHEN max(unit_price) <= 450000 THEN 'Success' ELSE 'Failure' END FROM fact_sales
UNION ALL
SELECT 'base_price_min', 'base_price', 'Minimum', min(base_price),
       CASE WHEN min(base_price) >= 0 THEN 'Success' ELSE 'Failure' END FROM dim_products

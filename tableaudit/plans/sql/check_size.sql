-- Row counts against strict lower thresholds.
SELECT 'fact_sales_size' AS "constraint", '*' AS column_name, 'Size' AS metric_name,
       count(*)::DOUBLE AS metric_value,
       CASE WHEN count(*) > 1000 THEN 'Success' ELSE 'Failure' END AS status FROM fact_sales
UNION ALL
SELECT 'dim_stores_size', '*', 'Size', count(*)::DOUBLE,
       CASE WHEN count(*) > 1000000 THEN 'Success' ELSE 'Failure' END FROM dim_stores

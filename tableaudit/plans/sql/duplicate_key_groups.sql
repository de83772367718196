-- Repeated keys of fact_sales and dim_customers with their rows and distinct row versions.
SELECT 'fact_sales' AS table_name, sale_id::VARCHAR AS key_value, count(*) AS occurrences,
       count(DISTINCT f) AS versions
FROM fact_sales f WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers', customer_id::VARCHAR, count(*), count(DISTINCT c)
FROM dim_customers c WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1

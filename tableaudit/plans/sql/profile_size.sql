-- fact_sales row count under column '*'.
SELECT '*' AS column_name, 'Size' AS metric_name, count(*)::DOUBLE AS metric_value FROM fact_sales

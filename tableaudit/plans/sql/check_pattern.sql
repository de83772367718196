-- Share of rows whose value contains a match of the pattern (NULL does not match).
WITH m AS (
  SELECT 'email_format' AS c, 'email' AS col,
         count(*) FILTER (WHERE regexp_matches(email, '^[^@\s]+@[^@\s]+\.[a-z]+$'))::DOUBLE
           / nullif(count(*), 0) AS v FROM dim_customers
  UNION ALL
  SELECT 'currency_format', 'currency',
         count(*) FILTER (WHERE regexp_matches(currency, '^[A-Z]{3}$'))::DOUBLE
           / nullif(count(*), 0) FROM fact_sales)
SELECT c AS "constraint", col AS column_name, 'PatternMatch' AS metric_name, v AS metric_value,
       CASE WHEN v = 1 THEN 'Success' ELSE 'Failure' END AS status FROM m

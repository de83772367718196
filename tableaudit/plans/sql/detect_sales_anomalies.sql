-- Sales per date beside the median of the 28 dates before, and amounts far outside the quartiles.
WITH s AS (SELECT CAST(sale_timestamp AT TIME ZONE 'UTC' AS DATE) AS sale_date, total_amount FROM fact_sales WHERE sale_timestamp IS NOT NULL),
q AS (
  SELECT quantile_cont(total_amount, 0.25) AS a, quantile_cont(total_amount, 0.75) AS b
  FROM s WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)),
d AS (
  SELECT sale_date, count(*) AS n,
         count(*) FILTER (WHERE isnan(total_amount) OR total_amount < a - 3 * (b - a) OR total_amount > b + 3 * (b - a)) AS extreme
  FROM s, q GROUP BY sale_date),
c AS (SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date FROM s),
f AS (SELECT sale_date, coalesce(n, 0) AS n, coalesce(extreme, 0) AS extreme FROM c LEFT JOIN d USING (sale_date)),
t AS (
  SELECT *, CASE WHEN count(*) OVER w = 28 THEN median(n) OVER w END AS typical
  FROM f WINDOW w AS (ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT sale_date, n AS row_count, typical AS typical_rows,
       CASE WHEN typical IS NULL THEN NULL WHEN n > 2 * typical THEN 'SPIKE' WHEN n < typical / 2 THEN 'DROP' ELSE 'NORMAL' END AS volume,
       extreme AS extreme_amounts
FROM t

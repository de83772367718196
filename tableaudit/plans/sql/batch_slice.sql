-- fact_sales rows of the UTC day 2025-10-28.
SELECT * FROM fact_sales
WHERE sale_timestamp >= TIMESTAMPTZ '2025-10-28 00:00:00+00'
  AND sale_timestamp < TIMESTAMPTZ '2025-10-29 00:00:00+00'

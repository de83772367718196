-- Every fact_sales row plus one copy of each row whose duplicate draw is below 0.02.
SELECT * FROM fact_sales
UNION ALL
SELECT * FROM fact_sales
WHERE ('0x' || substr(md5('42:duplicate:' || sale_id), 1, 8))::BIGINT / 4294967296.0 < 0.02

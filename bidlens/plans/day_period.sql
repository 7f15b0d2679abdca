-- DuckDB reference for day_period: the tables are views under their own names.
SELECT impid, CASE WHEN h IS NULL THEN NULL WHEN h <= 5 OR h >= 18 THEN 'Night' WHEN h BETWEEN 7 AND 10 THEN 'Morning' ELSE 'Afternoon' END AS period FROM (SELECT impid, CAST((((timestamp % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS h FROM train_impressions) r

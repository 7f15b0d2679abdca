-- DuckDB reference for hourly_traffic: the tables are views under their own names.
SELECT CAST((((timestamp % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS hour, exchange, count(*) AS rows, count(*) FILTER (WHERE label IS TRUE) AS positives FROM train_impressions GROUP BY 1, 2

-- DuckDB reference for hour_of_day: the tables are views under their own names.
SELECT impid, CAST((((timestamp % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS hour FROM train_impressions

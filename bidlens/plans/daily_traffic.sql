-- DuckDB reference for daily_traffic: the tables are views under their own names.
SELECT CAST((timestamp - (((timestamp % 86400) + 86400) % 86400)) // 86400 AS BIGINT) AS epoch_day, count(*) AS rows,
       count(*) FILTER (WHERE label IS TRUE) AS positives, avg(bidfloor) FILTER (WHERE NOT isnan(bidfloor)) AS mean_bidfloor
FROM train_impressions GROUP BY 1

-- DuckDB reference for publisher_daily_click_rate: the tables are views under their own names.
SELECT publisher, CAST((timestamp - (((timestamp % 86400) + 86400) % 86400)) // 86400 AS BIGINT) AS epoch_day,
       count(*) AS rows, count(*) FILTER (WHERE label IS TRUE) AS positives,
       CAST(count(*) FILTER (WHERE label IS TRUE) AS DOUBLE) / count(*) AS rate
FROM train_impressions WHERE publisher IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 1

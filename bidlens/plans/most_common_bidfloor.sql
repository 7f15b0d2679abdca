-- DuckDB reference for most_common_bidfloor: the tables are views under their own names.
WITH counts AS (SELECT bidfloor, count(*) AS n FROM train_impressions WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor) GROUP BY bidfloor)
SELECT (SELECT bidfloor FROM counts ORDER BY n DESC, bidfloor LIMIT 1) AS bidfloor, coalesce((SELECT max(n) FROM counts), 0) AS rows

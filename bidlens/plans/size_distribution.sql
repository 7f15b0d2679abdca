-- DuckDB reference for size_distribution: the tables are views under their own names.
SELECT '[' || coalesce(array_to_string(size, ','), '') || ']' AS size, count(*) AS rows, count(*) FILTER (WHERE label IS TRUE) AS positives FROM train_impressions GROUP BY 1

-- DuckDB reference for class_balance: the tables are views under their own names.
SELECT count(*) AS n, count(*) FILTER (WHERE label IS NOT TRUE) AS negatives,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE label IS TRUE) AS DOUBLE) / count(*) END AS ratio
FROM train_impressions

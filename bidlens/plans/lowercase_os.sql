-- DuckDB reference for lowercase_os: the tables are views under their own names.
SELECT impid, lower(os) AS os FROM train_impressions

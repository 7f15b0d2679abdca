-- DuckDB reference for size_key: the tables are views under their own names.
SELECT impid, '[' || coalesce(array_to_string(size, ','), '') || ']' AS size FROM train_impressions

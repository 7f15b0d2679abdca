-- DuckDB reference for os_variants: the tables are views under their own names.
SELECT os AS raw_os, coalesce(lower(os), 'NA') AS clean_os, count(*) AS rows FROM train_impressions GROUP BY os

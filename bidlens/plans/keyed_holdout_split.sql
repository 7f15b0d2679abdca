-- DuckDB reference for keyed_holdout_split: the tables are views under their own names.
SELECT impid, ('0x' || substr(md5(impid), 1, 8))::BIGINT % 10 = 0 AS holdout FROM train_impressions

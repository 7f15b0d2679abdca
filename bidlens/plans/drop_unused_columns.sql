-- DuckDB reference for drop_unused_columns: the tables are views under their own names.
SELECT timestamp, appOrSite, bidfloor, exchange, media, os, publisher, size, interests, label FROM train_impressions

-- DuckDB reference for timestamp_range_by_exchange: the tables are views under their own names.
SELECT exchange, count(*) AS rows, count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamps,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
FROM train_impressions GROUP BY exchange

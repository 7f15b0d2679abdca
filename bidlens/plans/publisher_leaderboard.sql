-- DuckDB reference for publisher_leaderboard: the tables are views under their own names.
WITH c AS (SELECT publisher, count(*) AS rows, count(*) FILTER (WHERE label IS TRUE) AS positives FROM train_impressions WHERE publisher IS NOT NULL GROUP BY publisher),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY rows DESC, publisher) AS INTEGER) AS rank FROM c)
SELECT publisher, rank, rows, positives, CAST(positives AS DOUBLE) / rows AS rate, CAST(rows AS DOUBLE) / (SELECT count(*) FROM train_impressions) AS share
FROM r WHERE rank <= 20

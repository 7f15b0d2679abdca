-- DuckDB reference for duplicate_impressions: the tables are views under their own names.
WITH v AS (SELECT impid, "user", network, city, type, timestamp, appOrSite, bidfloor, exchange, media, os, publisher, size, interests, label, count(*) AS n FROM train_impressions GROUP BY ALL)
SELECT impid, sum(n)::BIGINT AS copies, count(*) AS versions FROM v GROUP BY impid HAVING sum(n) > 1

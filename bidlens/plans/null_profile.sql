-- DuckDB reference for null_profile: the tables are views under their own names.
SELECT 'impid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "impid" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'user' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "user" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'network' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "network" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "city" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "type" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'appOrSite' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "appOrSite" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'bidfloor' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "bidfloor" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'exchange' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "exchange" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'media' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "media" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'os' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "os" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'publisher' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "publisher" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'size' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "size" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'interests' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "interests" IS NULL) AS nulls FROM train_impressions
UNION ALL SELECT 'label' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "label" IS NULL) AS nulls FROM train_impressions

-- DuckDB reference for feature_slot_map: the tables are views under their own names.
WITH cleaned AS (
  SELECT impid, CASE WHEN h IS NULL THEN NULL WHEN h <= 5 OR h >= 18 THEN 'Night' WHEN h BETWEEN 7 AND 10 THEN 'Morning' ELSE 'Afternoon' END AS period, appOrSite, CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN coalesce((SELECT bidfloor FROM train_impressions WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor) GROUP BY bidfloor ORDER BY count(*) DESC, bidfloor LIMIT 1), bidfloor) ELSE bidfloor END AS bidfloor,
         exchange, media, lower(os) AS os, publisher, '[' || coalesce(array_to_string(size, ','), '') || ']' AS size, CASE WHEN interests IS NULL THEN 'No interest' WHEN interests = '' THEN 'Didn''t work' WHEN len(list_filter(string_split_regex(interests, '[,-]'), lambda t: starts_with(t, 'IAB'))) = 0 THEN 'No interest' ELSE array_to_string(list_filter(string_split_regex(interests, '[,-]'), lambda t, i: starts_with(t, 'IAB') AND list_position(string_split_regex(interests, '[,-]'), t) = i), ',') END AS interests, label
  FROM (SELECT *, CAST((((timestamp % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS h FROM train_impressions) r
),
balance AS (SELECT CAST(count(*) FILTER (WHERE label IS TRUE) AS DOUBLE) / count(*) AS ratio FROM train_impressions),
tt AS (
  SELECT coalesce(impid, 'NA') AS impid, coalesce(period, 'NA') AS period, coalesce(appOrSite, 'NA') AS appOrSite, bidfloor,
         coalesce(exchange, 'NA') AS exchange, coalesce(media, 'NA') AS media, coalesce(os, 'NA') AS os,
         coalesce(publisher, 'NA') AS publisher, size, interests,
         CASE WHEN label IS TRUE THEN 1.0 ELSE 0.0 END AS label,
         CASE WHEN label IS TRUE THEN 1.0 - (SELECT ratio FROM balance) ELSE (SELECT ratio FROM balance) END AS classWeightCol
  FROM cleaned
),
long AS (
  SELECT 'appOrSite' AS column_name, appOrSite AS value, label FROM tt
  UNION ALL SELECT 'exchange' AS column_name, exchange AS value, label FROM tt
  UNION ALL SELECT 'media' AS column_name, media AS value, label FROM tt
  UNION ALL SELECT 'os' AS column_name, os AS value, label FROM tt
  UNION ALL SELECT 'publisher' AS column_name, publisher AS value, label FROM tt
  UNION ALL SELECT 'size' AS column_name, size AS value, label FROM tt
  UNION ALL SELECT 'period' AS column_name, period AS value, label FROM tt
  UNION ALL SELECT 'interests' AS column_name, interests AS value, label FROM tt
),
dict AS (
  SELECT column_name, value, count(*) AS rows, count(*) FILTER (WHERE label = 1.0) AS positives,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS DOUBLE) AS "index"
  FROM long GROUP BY column_name, value
),
ord(column_name, pos) AS (VALUES ('appOrSite', 0), ('exchange', 1), ('media', 2), ('os', 3), ('publisher', 4), ('size', 5), ('period', 6), ('interests', 7)),
sizes AS (SELECT o.column_name, o.pos, count(d.value) AS k FROM ord o LEFT JOIN dict d ON d.column_name = o.column_name GROUP BY o.column_name, o.pos),
layout AS (SELECT column_name, k, greatest(k - 1, 0) AS width,
                  1 + coalesce(sum(greatest(k - 1, 0)) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS "offset"
           FROM sizes)
SELECT 0 AS slot, 'bidfloor' AS feature, CAST(NULL AS VARCHAR) AS category
UNION ALL
SELECT CAST(l."offset" + d."index" AS INTEGER) AS slot, d.column_name AS feature, d.value AS category
FROM dict d JOIN layout l ON l.column_name = d.column_name WHERE d."index" < l.k - 1

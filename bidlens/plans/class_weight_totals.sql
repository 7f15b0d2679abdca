-- DuckDB reference for class_weight_totals: the tables are views under their own names.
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
)
SELECT label, count(*) AS rows, sum(classWeightCol) AS weight_total FROM tt GROUP BY label

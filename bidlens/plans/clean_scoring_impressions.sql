-- DuckDB reference for clean_scoring_impressions: the tables are views under their own names.
WITH typed AS (
  SELECT NULLIF(impid, '') AS impid, NULLIF("user", '') AS "user", NULLIF(network, '') AS network, NULLIF(city, '') AS city,
         NULLIF(type, '') AS type, CASE WHEN regexp_full_match(trim(timestamp, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(timestamp, ' ') AS BIGINT) END AS timestamp, NULLIF(appOrSite, '') AS appOrSite,
         CASE WHEN trim(bidfloor, ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(trim(bidfloor, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(bidfloor, ' ') AS DOUBLE) END AS bidfloor, NULLIF(exchange, '') AS exchange, NULLIF(media, '') AS media, NULLIF(os, '') AS os,
         NULLIF(publisher, '') AS publisher, NULLIF(size, '') AS size, NULLIF(interests, '') AS interests
  FROM score_impressions
),
scleaned AS (
  SELECT impid, CASE WHEN h IS NULL THEN NULL WHEN h <= 5 OR h >= 18 THEN 'Night' WHEN h BETWEEN 7 AND 10 THEN 'Morning' ELSE 'Afternoon' END AS period, appOrSite, CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN coalesce((SELECT bidfloor FROM typed WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor) GROUP BY bidfloor ORDER BY count(*) DESC, bidfloor LIMIT 1), bidfloor) ELSE bidfloor END AS bidfloor,
         exchange, media, lower(os) AS os, publisher, CASE WHEN size IS NULL THEN '[]' WHEN starts_with(size, '[') AND ends_with(size, ']') THEN size ELSE '[' || size || ']' END AS size, CASE WHEN interests IS NULL THEN 'No interest' WHEN interests = '' THEN 'Didn''t work' WHEN len(list_filter(string_split_regex(interests, '[,-]'), lambda t: starts_with(t, 'IAB'))) = 0 THEN 'No interest' ELSE array_to_string(list_filter(string_split_regex(interests, '[,-]'), lambda t, i: starts_with(t, 'IAB') AND list_position(string_split_regex(interests, '[,-]'), t) = i), ',') END AS interests
  FROM (SELECT *, CAST((((timestamp % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS h FROM typed) r
)
SELECT * FROM scleaned

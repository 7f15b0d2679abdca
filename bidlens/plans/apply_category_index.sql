-- DuckDB reference for apply_category_index: the tables are views under their own names.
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
typed AS (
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
),
st AS (
  SELECT coalesce(impid, 'NA') AS impid, coalesce(period, 'NA') AS period, coalesce(appOrSite, 'NA') AS appOrSite, bidfloor,
         coalesce(exchange, 'NA') AS exchange, coalesce(media, 'NA') AS media, coalesce(os, 'NA') AS os,
         coalesce(publisher, 'NA') AS publisher, size, interests
  FROM scleaned
)
SELECT st.impid, d_appOrSite."index" AS appOrSiteIndex, d_exchange."index" AS exchangeIndex, d_media."index" AS mediaIndex, d_os."index" AS osIndex, d_publisher."index" AS publisherIndex, d_size."index" AS sizeIndex, d_period."index" AS periodIndex, d_interests."index" AS interestsIndex
FROM st
JOIN dict d_appOrSite ON d_appOrSite.column_name = 'appOrSite' AND d_appOrSite.value = st.appOrSite
JOIN dict d_exchange ON d_exchange.column_name = 'exchange' AND d_exchange.value = st.exchange
JOIN dict d_media ON d_media.column_name = 'media' AND d_media.value = st.media
JOIN dict d_os ON d_os.column_name = 'os' AND d_os.value = st.os
JOIN dict d_publisher ON d_publisher.column_name = 'publisher' AND d_publisher.value = st.publisher
JOIN dict d_size ON d_size.column_name = 'size' AND d_size.value = st.size
JOIN dict d_period ON d_period.column_name = 'period' AND d_period.value = st.period
JOIN dict d_interests ON d_interests.column_name = 'interests' AND d_interests.value = st.interests

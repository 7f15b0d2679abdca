-- DuckDB reference for clean_then_export_indexed: the tables are views under their own names.
WITH ce AS (
  SELECT impid, type, CASE WHEN h IS NULL THEN NULL WHEN h <= 5 OR h >= 18 THEN 'Night' WHEN h BETWEEN 7 AND 10 THEN 'Morning' ELSE 'Afternoon' END AS period, appOrSite, CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN coalesce((SELECT bidfloor FROM train_impressions WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor) GROUP BY bidfloor ORDER BY count(*) DESC, bidfloor LIMIT 1), bidfloor) ELSE bidfloor END AS bidfloor,
         exchange, media, lower(os) AS os, publisher, '[' || coalesce(array_to_string(size, ','), '') || ']' AS size, CASE WHEN interests IS NULL THEN 'No interest' WHEN interests = '' THEN 'Didn''t work' WHEN len(list_filter(string_split_regex(interests, '[,-]'), lambda t: starts_with(t, 'IAB'))) = 0 THEN 'No interest' ELSE array_to_string(list_filter(string_split_regex(interests, '[,-]'), lambda t, i: starts_with(t, 'IAB') AND list_position(string_split_regex(interests, '[,-]'), t) = i), ',') END AS interests,
         CASE WHEN label THEN 'true' WHEN NOT label THEN 'false' END AS label
  FROM (SELECT *, CAST((((timestamp % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS h FROM train_impressions) r
),
fit AS (
  SELECT 'appOrSite' AS column_name, CAST(appOrSite AS VARCHAR) AS value FROM ce WHERE appOrSite IS NOT NULL
  UNION ALL SELECT 'exchange' AS column_name, CAST(exchange AS VARCHAR) AS value FROM ce WHERE appOrSite IS NOT NULL AND exchange IS NOT NULL
  UNION ALL SELECT 'label' AS column_name, CAST(label AS VARCHAR) AS value FROM ce WHERE appOrSite IS NOT NULL AND exchange IS NOT NULL AND label IS NOT NULL
  UNION ALL SELECT 'media' AS column_name, CAST(media AS VARCHAR) AS value FROM ce WHERE appOrSite IS NOT NULL AND exchange IS NOT NULL AND label IS NOT NULL AND media IS NOT NULL
  UNION ALL SELECT 'os' AS column_name, CAST(os AS VARCHAR) AS value FROM ce WHERE appOrSite IS NOT NULL AND exchange IS NOT NULL AND label IS NOT NULL AND media IS NOT NULL AND os IS NOT NULL
  UNION ALL SELECT 'publisher' AS column_name, CAST(publisher AS VARCHAR) AS value FROM ce WHERE appOrSite IS NOT NULL AND exchange IS NOT NULL AND label IS NOT NULL AND media IS NOT NULL AND os IS NOT NULL AND publisher IS NOT NULL
  UNION ALL SELECT 'size' AS column_name, CAST(size AS VARCHAR) AS value FROM ce WHERE appOrSite IS NOT NULL AND exchange IS NOT NULL AND label IS NOT NULL AND media IS NOT NULL AND os IS NOT NULL AND publisher IS NOT NULL AND size IS NOT NULL
  UNION ALL SELECT 'period' AS column_name, CAST(period AS VARCHAR) AS value FROM ce WHERE appOrSite IS NOT NULL AND exchange IS NOT NULL AND label IS NOT NULL AND media IS NOT NULL AND os IS NOT NULL AND publisher IS NOT NULL AND size IS NOT NULL AND period IS NOT NULL
  UNION ALL SELECT 'type' AS column_name, CAST(type AS VARCHAR) AS value FROM ce WHERE appOrSite IS NOT NULL AND exchange IS NOT NULL AND label IS NOT NULL AND media IS NOT NULL AND os IS NOT NULL AND publisher IS NOT NULL AND size IS NOT NULL AND period IS NOT NULL AND type IS NOT NULL
  UNION ALL SELECT 'interests' AS column_name, CAST(interests AS VARCHAR) AS value FROM ce WHERE appOrSite IS NOT NULL AND exchange IS NOT NULL AND label IS NOT NULL AND media IS NOT NULL AND os IS NOT NULL AND publisher IS NOT NULL AND size IS NOT NULL AND period IS NOT NULL AND type IS NOT NULL AND interests IS NOT NULL
),
d AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS DOUBLE) AS idx
  FROM fit GROUP BY column_name, value
)
SELECT e.impid, e.bidfloor, d_appOrSite.idx AS appOrSiteIndex, d_exchange.idx AS exchangeIndex, d_label.idx AS labelIndex, d_media.idx AS mediaIndex, d_os.idx AS osIndex, d_publisher.idx AS publisherIndex, d_size.idx AS sizeIndex, d_period.idx AS periodIndex, d_type.idx AS typeIndex, d_interests.idx AS interestsIndex
FROM ce e
JOIN d d_appOrSite ON d_appOrSite.column_name = 'appOrSite' AND d_appOrSite.value = CAST(e.appOrSite AS VARCHAR)
JOIN d d_exchange ON d_exchange.column_name = 'exchange' AND d_exchange.value = CAST(e.exchange AS VARCHAR)
JOIN d d_label ON d_label.column_name = 'label' AND d_label.value = CAST(e.label AS VARCHAR)
JOIN d d_media ON d_media.column_name = 'media' AND d_media.value = CAST(e.media AS VARCHAR)
JOIN d d_os ON d_os.column_name = 'os' AND d_os.value = CAST(e.os AS VARCHAR)
JOIN d d_publisher ON d_publisher.column_name = 'publisher' AND d_publisher.value = CAST(e.publisher AS VARCHAR)
JOIN d d_size ON d_size.column_name = 'size' AND d_size.value = CAST(e.size AS VARCHAR)
JOIN d d_period ON d_period.column_name = 'period' AND d_period.value = CAST(e.period AS VARCHAR)
JOIN d d_type ON d_type.column_name = 'type' AND d_type.value = CAST(e.type AS VARCHAR)
JOIN d d_interests ON d_interests.column_name = 'interests' AND d_interests.value = CAST(e.interests AS VARCHAR)

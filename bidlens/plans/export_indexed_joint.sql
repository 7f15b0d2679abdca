-- DuckDB reference for export_indexed_joint: the tables are views under their own names.
WITH ex AS (SELECT NULLIF(impid, '') AS impid, NULLIF(appOrSite, '') AS appOrSite, NULLIF(exchange, '') AS exchange, NULLIF(label, '') AS label, NULLIF(media, '') AS media, NULLIF(os, '') AS os, NULLIF(publisher, '') AS publisher, NULLIF(size, '') AS size, NULLIF(period, '') AS period, NULLIF(type, '') AS type, NULLIF(interests, '') AS interests, NULLIF(bidfloor, '') AS bidfloor FROM export_rows),
fit AS (
  SELECT 'appOrSite' AS column_name, CAST(appOrSite AS VARCHAR) AS value FROM ex WHERE appOrSite IS NOT NULL
  UNION ALL SELECT 'exchange' AS column_name, CAST(exchange AS VARCHAR) AS value FROM ex WHERE exchange IS NOT NULL
  UNION ALL SELECT 'label' AS column_name, CAST(label AS VARCHAR) AS value FROM ex WHERE label IS NOT NULL
  UNION ALL SELECT 'media' AS column_name, CAST(media AS VARCHAR) AS value FROM ex WHERE media IS NOT NULL
  UNION ALL SELECT 'os' AS column_name, CAST(os AS VARCHAR) AS value FROM ex WHERE os IS NOT NULL
  UNION ALL SELECT 'publisher' AS column_name, CAST(publisher AS VARCHAR) AS value FROM ex WHERE publisher IS NOT NULL
  UNION ALL SELECT 'size' AS column_name, CAST(size AS VARCHAR) AS value FROM ex WHERE size IS NOT NULL
  UNION ALL SELECT 'period' AS column_name, CAST(period AS VARCHAR) AS value FROM ex WHERE period IS NOT NULL
  UNION ALL SELECT 'type' AS column_name, CAST(type AS VARCHAR) AS value FROM ex WHERE type IS NOT NULL
  UNION ALL SELECT 'interests' AS column_name, CAST(interests AS VARCHAR) AS value FROM ex WHERE interests IS NOT NULL
),
d AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS DOUBLE) AS idx
  FROM fit GROUP BY column_name, value
)
SELECT e.impid, e.bidfloor, d_appOrSite.idx AS appOrSiteIndex, d_exchange.idx AS exchangeIndex, d_label.idx AS labelIndex, d_media.idx AS mediaIndex, d_os.idx AS osIndex, d_publisher.idx AS publisherIndex, d_size.idx AS sizeIndex, d_period.idx AS periodIndex, d_type.idx AS typeIndex, d_interests.idx AS interestsIndex
FROM ex e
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

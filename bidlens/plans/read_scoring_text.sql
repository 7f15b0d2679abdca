-- DuckDB reference for read_scoring_text: the tables are views under their own names.
WITH typed AS (
  SELECT NULLIF(impid, '') AS impid, NULLIF("user", '') AS "user", NULLIF(network, '') AS network, NULLIF(city, '') AS city,
         NULLIF(type, '') AS type, CASE WHEN regexp_full_match(trim(timestamp, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(timestamp, ' ') AS BIGINT) END AS timestamp, NULLIF(appOrSite, '') AS appOrSite,
         CASE WHEN trim(bidfloor, ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(trim(bidfloor, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(bidfloor, ' ') AS DOUBLE) END AS bidfloor, NULLIF(exchange, '') AS exchange, NULLIF(media, '') AS media, NULLIF(os, '') AS os,
         NULLIF(publisher, '') AS publisher, NULLIF(size, '') AS size, NULLIF(interests, '') AS interests
  FROM score_impressions
)
SELECT * FROM typed

-- DuckDB reference for scoring_text_validation: the tables are views under their own names.
SELECT impid, 'timestamp' AS column_name, timestamp AS raw_value FROM score_impressions
WHERE timestamp IS NOT NULL AND timestamp <> '' AND NOT regexp_full_match(trim(timestamp, ' '), '[+-]?[0-9]+')
UNION ALL
SELECT impid, 'bidfloor' AS column_name, bidfloor AS raw_value FROM score_impressions
WHERE bidfloor IS NOT NULL AND bidfloor <> '' AND trim(bidfloor, ' ') <> 'NaN' AND NOT regexp_full_match(trim(bidfloor, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')

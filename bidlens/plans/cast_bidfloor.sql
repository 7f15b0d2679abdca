-- DuckDB reference for cast_bidfloor: the tables are views under their own names.
SELECT impid, CASE WHEN trim(NULLIF(bidfloor, ')NULLIF(bidfloor, '), ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(trim(NULLIF(bidfloor, ')NULLIF(bidfloor, '), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NULLIF(bidfloor, ')NULLIF(bidfloor, '), ' ') AS DOUBLE) END AS bidfloor FROM score_impressions

-- DuckDB reference for encode_label: the tables are views under their own names.
WITH parsed AS (
  SELECT line_id, received_at, CASE WHEN json_type(line, '$."impid"') = 'VARCHAR' THEN json_extract_string(line, '$."impid"') END AS "impid", CASE WHEN json_type(line, '$."user"') = 'VARCHAR' THEN json_extract_string(line, '$."user"') END AS "user", CASE WHEN json_type(line, '$."network"') = 'VARCHAR' THEN json_extract_string(line, '$."network"') END AS "network", CASE WHEN json_type(line, '$."city"') = 'VARCHAR' THEN json_extract_string(line, '$."city"') END AS "city", CASE WHEN json_type(line, '$."type"') = 'VARCHAR' THEN json_extract_string(line, '$."type"') END AS "type", CASE WHEN json_type(line, '$."timestamp"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(line, '$."timestamp"') AS BIGINT) WHEN json_type(line, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."timestamp"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(line, '$."timestamp"') AS BIGINT) END AS timestamp, CASE WHEN json_type(line, '$."appOrSite"') = 'VARCHAR' THEN json_extract_string(line, '$."appOrSite"') END AS "appOrSite", CASE WHEN json_type(line, '$."bidfloor"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(line, '$."bidfloor"') AS DOUBLE) WHEN json_type(line, '$."bidfloor"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."bidfloor"'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$."bidfloor"') AS DOUBLE) END AS bidfloor, CASE WHEN json_type(line, '$."exchange"') = 'VARCHAR' THEN json_extract_string(line, '$."exchange"') END AS "exchange", CASE WHEN json_type(line, '$."media"') = 'VARCHAR' THEN json_extract_string(line, '$."media"') END AS "media", CASE WHEN json_type(line, '$."os"') = 'VARCHAR' THEN json_extract_string(line, '$."os"') END AS "os", CASE WHEN json_type(line, '$."publisher"') = 'VARCHAR' THEN json_extract_string(line, '$."publisher"') END AS "publisher", CASE WHEN json_type(line, '$."size"') = 'ARRAY' AND (len(json_extract(line, '$."size"[*]')) = 0 OR list_bool_and(list_transform(json_extract(line, '$."size"[*]'), lambda x: json_type(x) = 'NULL' OR (json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$') AS BIGINT) IS NOT NULL)))) THEN list_transform(json_extract(line, '$."size"[*]'), lambda x: TRY_CAST(json_extract_string(x, '$') AS BIGINT)) END AS size, CASE WHEN json_type(line, '$."interests"') = 'VARCHAR' THEN json_extract_string(line, '$."interests"') END AS "interests", CASE WHEN json_type(line, '$."label"') = 'BOOLEAN' OR json_type(line, '$."label"') = 'VARCHAR' THEN json_extract_string(line, '$."label"') END AS label
  FROM (SELECT line_id, received_at, CASE WHEN (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) THEN line END AS line FROM train_json_lines) o
  WHERE line IS NOT NULL
)
SELECT line_id, CASE WHEN label = 'true' THEN 1.0 ELSE 0.0 END AS label FROM parsed

-- DuckDB reference for json_quarantine: the tables are views under their own names.
SELECT line_id, received_at, line FROM train_json_lines WHERE NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)

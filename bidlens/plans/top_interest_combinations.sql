-- DuckDB reference for top_interest_combinations: the tables are views under their own names.
WITH norm AS (SELECT CASE WHEN interests IS NULL THEN 'No interest' WHEN interests = '' THEN 'Didn''t work' WHEN len(list_filter(string_split_regex(interests, '[,-]'), lambda t: starts_with(t, 'IAB'))) = 0 THEN 'No interest' ELSE array_to_string(list_filter(string_split_regex(interests, '[,-]'), lambda t, i: starts_with(t, 'IAB') AND list_position(string_split_regex(interests, '[,-]'), t) = i), ',') END AS interests, label FROM train_impressions),
c AS (SELECT interests, count(*) AS rows, count(*) FILTER (WHERE label IS TRUE) AS positives FROM norm GROUP BY interests),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY rows DESC, interests) AS INTEGER) AS rank FROM c)
SELECT interests, rows, positives, rank FROM r WHERE rank <= 20

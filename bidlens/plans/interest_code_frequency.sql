-- DuckDB reference for interest_code_frequency: the tables are views under their own names.
WITH norm AS (SELECT CASE WHEN interests IS NULL THEN 'No interest' WHEN interests = '' THEN 'Didn''t work' WHEN len(list_filter(string_split_regex(interests, '[,-]'), lambda t: starts_with(t, 'IAB'))) = 0 THEN 'No interest' ELSE array_to_string(list_filter(string_split_regex(interests, '[,-]'), lambda t, i: starts_with(t, 'IAB') AND list_position(string_split_regex(interests, '[,-]'), t) = i), ',') END AS interests, label FROM train_impressions),
codes AS (SELECT unnest(list_distinct(string_split(interests, ','))) AS code, label FROM norm WHERE interests NOT IN ('No interest', 'Didn''t work'))
SELECT code, count(*) AS rows, count(*) FILTER (WHERE label IS TRUE) AS positives FROM codes GROUP BY code

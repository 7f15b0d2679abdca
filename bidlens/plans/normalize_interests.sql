-- DuckDB reference for normalize_interests: the tables are views under their own names.
SELECT impid, CASE WHEN interests IS NULL THEN 'No interest' WHEN interests = '' THEN 'Didn''t work' WHEN len(list_filter(string_split_regex(interests, '[,-]'), lambda t: starts_with(t, 'IAB'))) = 0 THEN 'No interest' ELSE array_to_string(list_filter(string_split_regex(interests, '[,-]'), lambda t, i: starts_with(t, 'IAB') AND list_position(string_split_regex(interests, '[,-]'), t) = i), ',') END AS interests FROM train_impressions

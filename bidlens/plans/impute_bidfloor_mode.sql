-- DuckDB reference for impute_bidfloor_mode: the tables are views under their own names.
SELECT impid, CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN coalesce((SELECT bidfloor FROM train_impressions WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor) GROUP BY bidfloor ORDER BY count(*) DESC, bidfloor LIMIT 1), bidfloor) ELSE bidfloor END AS bidfloor FROM train_impressions

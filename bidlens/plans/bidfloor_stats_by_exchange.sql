-- DuckDB reference for bidfloor_stats_by_exchange: the tables are views under their own names.
SELECT exchange, count(*) AS rows, count(*) FILTER (WHERE NOT (bidfloor IS NOT NULL AND NOT isnan(bidfloor))) AS missing,
       min(bidfloor) FILTER (WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor)) AS min_bidfloor, max(bidfloor) FILTER (WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor)) AS max_bidfloor,
       avg(bidfloor) FILTER (WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor)) AS mean_bidfloor, count(DISTINCT bidfloor) FILTER (WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor)) AS distinct_values
FROM train_impressions GROUP BY exchange

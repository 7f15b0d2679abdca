-- DuckDB reference for click_capture_curve: the tables are views under their own names.
WITH cleaned AS (
  SELECT impid, CASE WHEN h IS NULL THEN NULL WHEN h <= 5 OR h >= 18 THEN 'Night' WHEN h BETWEEN 7 AND 10 THEN 'Morning' ELSE 'Afternoon' END AS period, appOrSite, CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN coalesce((SELECT bidfloor FROM train_impressions WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor) GROUP BY bidfloor ORDER BY count(*) DESC, bidfloor LIMIT 1), bidfloor) ELSE bidfloor END AS bidfloor,
         exchange, media, lower(os) AS os, publisher, '[' || coalesce(array_to_string(size, ','), '') || ']' AS size, CASE WHEN interests IS NULL THEN 'No interest' WHEN interests = '' THEN 'Didn''t work' WHEN len(list_filter(string_split_regex(interests, '[,-]'), lambda t: starts_with(t, 'IAB'))) = 0 THEN 'No interest' ELSE array_to_string(list_filter(string_split_regex(interests, '[,-]'), lambda t, i: starts_with(t, 'IAB') AND list_position(string_split_regex(interests, '[,-]'), t) = i), ',') END AS interests, label
  FROM (SELECT *, CAST((((timestamp % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS h FROM train_impressions) r
),
cna AS (
  SELECT coalesce(impid, 'NA') AS impid, coalesce(period, 'NA') AS period, coalesce(appOrSite, 'NA') AS appOrSite, bidfloor,
         coalesce(exchange, 'NA') AS exchange, coalesce(media, 'NA') AS media, coalesce(os, 'NA') AS os,
         coalesce(publisher, 'NA') AS publisher, size, interests, CASE WHEN label IS TRUE THEN 1.0 ELSE 0.0 END AS label
  FROM cleaned
),
w AS (SELECT feature, category, max(weight) AS weight FROM scoring_weights GROUP BY feature, category),
zs AS (
  SELECT s.*, coalesce((SELECT weight FROM w WHERE feature = 'intercept'), 0.0) + coalesce(s.bidfloor * (SELECT weight FROM w WHERE feature = 'bidfloor'), 0.0) + coalesce(w_appOrSite.weight, 0.0) + coalesce(w_exchange.weight, 0.0) + coalesce(w_media.weight, 0.0) + coalesce(w_os.weight, 0.0) + coalesce(w_publisher.weight, 0.0) + coalesce(w_size.weight, 0.0) + coalesce(w_period.weight, 0.0) + coalesce(w_interests.weight, 0.0) AS z
  FROM cna s
  LEFT JOIN w w_appOrSite ON w_appOrSite.feature = 'appOrSite' AND w_appOrSite.category = s.appOrSite
  LEFT JOIN w w_exchange ON w_exchange.feature = 'exchange' AND w_exchange.category = s.exchange
  LEFT JOIN w w_media ON w_media.feature = 'media' AND w_media.category = s.media
  LEFT JOIN w w_os ON w_os.feature = 'os' AND w_os.category = s.os
  LEFT JOIN w w_publisher ON w_publisher.feature = 'publisher' AND w_publisher.category = s.publisher
  LEFT JOIN w w_size ON w_size.feature = 'size' AND w_size.category = s.size
  LEFT JOIN w w_period ON w_period.feature = 'period' AND w_period.category = s.period
  LEFT JOIN w w_interests ON w_interests.feature = 'interests' AND w_interests.category = s.interests
),
scored AS (SELECT *, 1.0 / (1.0 + exp(-z)) AS probability, CASE WHEN 1.0 / (1.0 + exp(-z)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM zs),
ps AS (SELECT round(probability, 9) AS p, count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS c FROM scored GROUP BY 1),
running AS (SELECT p, sum(n) OVER w AS bought, sum(c) OVER w AS clicks, sum(n) OVER () AS total, sum(c) OVER () AS all_clicks FROM ps WINDOW w AS (ORDER BY p DESC)),
percents AS (SELECT CAST(unnest(range(1, 101)) AS INTEGER) AS percent)
SELECT percent, max(p) AS min_probability, CAST(min(bought) AS BIGINT) AS impressions, CAST(min(clicks) AS BIGINT) AS clicks,
       CASE WHEN max(all_clicks) > 0 THEN min(clicks) / max(all_clicks) END AS click_share
FROM percents JOIN running ON bought * 100 >= percent * total GROUP BY percent

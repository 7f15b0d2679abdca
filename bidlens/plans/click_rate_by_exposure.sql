-- Click rate by how many impressions a user had seen before.
WITH seen AS (
    SELECT "user", impid,
           min(CASE WHEN timestamp >= 100000000000 THEN CAST(floor(timestamp / 1000.0) AS BIGINT) ELSE timestamp END) AS t,
           bool_or(coalesce(label, false)) AS clicked
    FROM train_impressions
    WHERE "user" IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT rank() OVER (PARTITION BY "user" ORDER BY t) AS exposure, clicked FROM seen
)
SELECT exposure, count(*) AS impressions, count_if(clicked) AS clicks, count_if(clicked) / count(*) AS rate
FROM ranked GROUP BY exposure

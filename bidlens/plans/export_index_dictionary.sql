-- Dictionaries of the indexed export: each column's values over the rows with no value missing up to that column.
WITH text AS (
    SELECT nullif("appOrSite", '') AS appOrSite, nullif(exchange, '') AS exchange, nullif(label, '') AS label,
           nullif(media, '') AS media, nullif(os, '') AS os, nullif(publisher, '') AS publisher, nullif(size, '') AS size,
           nullif(period, '') AS period, nullif(type, '') AS type, nullif(interests, '') AS interests
    FROM export_rows
), entries AS (
    SELECT unnest([
        {'c': 'appOrSite', 'v': appOrSite, 'ok': appOrSite IS NOT NULL},
        {'c': 'exchange', 'v': exchange, 'ok': len(list_filter([appOrSite, exchange], lambda x: x IS NULL)) = 0},
        {'c': 'label', 'v': label, 'ok': len(list_filter([appOrSite, exchange, label], lambda x: x IS NULL)) = 0},
        {'c': 'media', 'v': media, 'ok': len(list_filter([appOrSite, exchange, label, media], lambda x: x IS NULL)) = 0},
        {'c': 'os', 'v': os, 'ok': len(list_filter([appOrSite, exchange, label, media, os], lambda x: x IS NULL)) = 0},
        {'c': 'publisher', 'v': publisher, 'ok': len(list_filter([appOrSite, exchange, label, media, os, publisher], lambda x: x IS NULL)) = 0},
        {'c': 'size', 'v': size, 'ok': len(list_filter([appOrSite, exchange, label, media, os, publisher, size], lambda x: x IS NULL)) = 0},
        {'c': 'period', 'v': period, 'ok': len(list_filter([appOrSite, exchange, label, media, os, publisher, size, period], lambda x: x IS NULL)) = 0},
        {'c': 'type', 'v': type, 'ok': len(list_filter([appOrSite, exchange, label, media, os, publisher, size, period, type], lambda x: x IS NULL)) = 0},
        {'c': 'interests', 'v': interests, 'ok': len(list_filter([appOrSite, exchange, label, media, os, publisher, size, period, type, interests], lambda x: x IS NULL)) = 0}
    ]) AS e
    FROM text
), counts AS (
    SELECT e.c AS column_name, e.v AS value, count(*) AS n FROM entries WHERE e.ok GROUP BY ALL
)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS DOUBLE) AS index, value, n AS rows
FROM counts

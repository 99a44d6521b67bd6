-- Distinct periods with route activity per grain, indexed from 0.
WITH b AS (
  SELECT nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS o,
         nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS d,
         try_cast(regexp_extract(started_at, '^(\d{4}-\d{2}-\d{2})[ T]\d{2}:\d{2}:\d{2}', 1) || ' ' ||
                  regexp_extract(started_at, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) AS sl
  FROM trips
), v AS (SELECT o, d, strftime(sl, '%Y-%m-%d') AS day, CAST(hour(sl) AS INTEGER) AS hour FROM b WHERE sl IS NOT NULL),
p AS (SELECT day FROM v WHERE o IS NOT NULL AND d IS NOT NULL AND o <> d),
g AS (SELECT DISTINCT 'year' AS grain, substr(day, 1, 4) AS period FROM p
      UNION SELECT 'month', substr(day, 1, 7) FROM p
      UNION SELECT 'day', day FROM p)
SELECT grain, CAST(row_number() OVER (PARTITION BY grain ORDER BY period) - 1 AS INTEGER) AS idx, period FROM g

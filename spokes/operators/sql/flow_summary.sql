-- One row: trips processed, distinct active periods, pairs and route years.
WITH b AS (
  SELECT nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS o,
         nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS d,
         try_cast(regexp_extract(started_at, '^(\d{4}-\d{2}-\d{2})[ T]\d{2}:\d{2}:\d{2}', 1) || ' ' ||
                  regexp_extract(started_at, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) AS sl
  FROM trips
), v AS (SELECT o, d, strftime(sl, '%Y-%m-%d') AS day, CAST(hour(sl) AS INTEGER) AS hour FROM b WHERE sl IS NOT NULL)
SELECT count(*) AS trips_processed,
       count(DISTINCT CASE WHEN o IS NOT NULL OR (d IS NOT NULL AND (o IS NULL OR o <> d)) THEN substr(day, 1, 4) END) AS station_years,
       count(DISTINCT CASE WHEN o IS NOT NULL OR (d IS NOT NULL AND (o IS NULL OR o <> d)) THEN substr(day, 1, 7) END) AS station_months,
       count(DISTINCT CASE WHEN o IS NOT NULL OR (d IS NOT NULL AND (o IS NULL OR o <> d)) THEN day END) AS station_days,
       count(DISTINCT CASE WHEN o IS NOT NULL AND d IS NOT NULL AND o <> d THEN o || '|' || d END) AS route_pairs,
       count(DISTINCT CASE WHEN o IS NOT NULL AND d IS NOT NULL AND o <> d THEN substr(day, 1, 4) END) AS route_years
FROM v

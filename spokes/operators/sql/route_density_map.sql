-- Per start year: slim routes used that year, with counts and weights scaled within the year.
WITH cache_docs AS (
  SELECT coalesce(origin_id, nullif(regexp_extract(file_name, '^([^_]*)_', 1), '')) AS origin_id,
         coalesce(dest_id, nullif(regexp_extract(file_name, '^[^_]*_(.*)\.json$', 1), '')) AS dest_id,
         response
  FROM route_cache
), slim AS (
  SELECT origin_id, dest_id FROM cache_docs WHERE response IS NOT NULL AND response.routes[1] IS NOT NULL
), b AS (
  SELECT nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS o,
         nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS d,
         try_cast(regexp_extract(started_at, '^(\d{4}-\d{2}-\d{2})[ T]\d{2}:\d{2}:\d{2}', 1) || ' ' ||
                  regexp_extract(started_at, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) AS sl
  FROM trips
), counts AS (
  SELECT strftime(sl, '%Y') AS period, o AS origin_id, d AS dest_id, count(*) AS count
  FROM b WHERE sl IS NOT NULL AND o IS NOT NULL AND d IS NOT NULL AND o <> d GROUP BY 1, 2, 3
), used AS (
  SELECT c.period, c.origin_id, c.dest_id, c.count
  FROM slim s JOIN counts c USING (origin_id, dest_id) WHERE c.count >= 1
), r AS (SELECT period, min(count) AS cmin, max(count) AS cmax FROM used GROUP BY period)
SELECT period, origin_id, dest_id, count,
       CASE WHEN cmax = cmin THEN 0.15 + count * 0.75
            ELSE 0.15 + (count - cmin) / (cmax - cmin) * 0.75 END AS weight
FROM used JOIN r USING (period)

-- The first route of each usable cache document as a slim route.
WITH cache_docs AS (
  SELECT file_name,
         coalesce(origin_id, nullif(regexp_extract(file_name, '^([^_]*)_', 1), '')) AS origin_id,
         coalesce(dest_id, nullif(regexp_extract(file_name, '^[^_]*_(.*)\.json$', 1), '')) AS dest_id,
         fetched_at, response
  FROM route_cache
), usable AS (
  SELECT origin_id, dest_id, arg_min(response, file_name) AS response
  FROM cache_docs WHERE response IS NOT NULL GROUP BY origin_id, dest_id
),
slim AS (
  SELECT origin_id, dest_id,
         CASE WHEN regexp_full_match(coalesce(r.duration, ''), '[0-9]+s') THEN CAST(rtrim(r.duration, 's') AS BIGINT) END AS duration_sec,
         r.distanceMeters AS distance_m, nullif(r.polyline.encodedPolyline, '') AS encodedPolyline
  FROM (SELECT origin_id, dest_id, response.routes[1] AS r FROM cache_docs WHERE response IS NOT NULL)
  WHERE r IS NOT NULL
)
SELECT origin_id, dest_id, duration_sec, distance_m, encodedPolyline FROM slim

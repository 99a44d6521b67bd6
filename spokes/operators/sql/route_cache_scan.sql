-- Every cache document with its pair, parsed fetch time and status.
WITH cache_docs AS (
  SELECT file_name,
         coalesce(origin_id, nullif(regexp_extract(file_name, '^([^_]*)_', 1), '')) AS origin_id,
         coalesce(dest_id, nullif(regexp_extract(file_name, '^[^_]*_(.*)\.json$', 1), '')) AS dest_id,
         fetched_at, response
  FROM route_cache
), usable AS (
  SELECT origin_id, dest_id, arg_min(response, file_name) AS response
  FROM cache_docs WHERE response IS NOT NULL GROUP BY origin_id, dest_id
)
SELECT file_name, origin_id, dest_id, CAST(fetched_at AS TIMESTAMP) AS fetched_local,
       CASE WHEN response IS NULL THEN 'no_response'
            WHEN response.routes IS NULL OR len(response.routes) = 0 THEN 'no_routes' ELSE 'ok' END AS status,
       response
FROM cache_docs

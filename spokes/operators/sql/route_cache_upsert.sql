-- Fetched documents merged into the cache, one per pair.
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
f AS (SELECT origin_id, dest_id, arg_max(fetched_at, (fetched_at, fetch_id)) AS fetched_at,
             arg_max(response, (fetched_at, fetch_id)) AS response
      FROM route_fetches WHERE response IS NOT NULL GROUP BY origin_id, dest_id),
c AS (SELECT origin_id, dest_id, arg_max(fetched_at, (response IS NOT NULL, fetched_at, file_name)) AS fetched_at,
             arg_max(response, (response IS NOT NULL, fetched_at, file_name)) AS response
      FROM cache_docs GROUP BY origin_id, dest_id)
SELECT coalesce(c.origin_id, f.origin_id) AS origin_id, coalesce(c.dest_id, f.dest_id) AS dest_id,
       CASE WHEN c.response IS NOT NULL OR f.origin_id IS NULL THEN c.fetched_at ELSE f.fetched_at END AS fetched_at,
       CASE WHEN c.response IS NOT NULL OR f.origin_id IS NULL THEN 'cache' ELSE 'fetch' END AS source,
       CASE WHEN c.response IS NOT NULL OR f.origin_id IS NULL THEN c.response ELSE f.response END AS response
FROM c FULL OUTER JOIN f ON c.origin_id = f.origin_id AND c.dest_id = f.dest_id

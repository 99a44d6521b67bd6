-- Per decoded route: bounding box, first and last vertex; plus one row (null ids)
-- with the box over all vertices.
WITH cache_docs AS (
  SELECT coalesce(origin_id, nullif(regexp_extract(file_name, '^([^_]*)_', 1), '')) AS origin_id,
         coalesce(dest_id, nullif(regexp_extract(file_name, '^[^_]*_(.*)\.json$', 1), '')) AS dest_id,
         response
  FROM route_cache
), slim AS (
  SELECT origin_id, dest_id, nullif(r.polyline.encodedPolyline, '') AS poly
  FROM (SELECT origin_id, dest_id, response.routes[1] AS r FROM cache_docs WHERE response IS NOT NULL)
  WHERE r IS NOT NULL
), raw AS (
  SELECT origin_id, dest_id,
         list_transform(regexp_extract_all(poly, '[_-~]*[?-^]'),
           lambda ch: list_sum(list_transform(range(length(ch)),
             lambda i: CAST((ascii(substr(ch, i + 1, 1)) - 63) & 31 AS BIGINT) << (5 * i)))) AS nums
  FROM slim
  WHERE poly IS NOT NULL AND regexp_full_match(poly, '([_-~]*[?-^])+')
), signed AS (
  SELECT origin_id, dest_id,
         list_transform(nums, lambda n: CASE WHEN n & 1 = 1 THEN -((n >> 1) + 1) ELSE n >> 1 END) AS v
  FROM raw WHERE len(nums) % 2 = 0
), deltas AS (
  SELECT origin_id, dest_id, seq, v[2 * seq + 1] AS dlat, v[2 * seq + 2] AS dlon
  FROM (SELECT origin_id, dest_id, v, unnest(range(len(v) // 2)) AS seq FROM signed)
), vertices AS (
  SELECT origin_id, dest_id, CAST(seq AS INTEGER) AS seq,
         sum(dlat) OVER w / 1e5 AS lat, sum(dlon) OVER w / 1e5 AS lon
  FROM deltas
  WINDOW w AS (PARTITION BY origin_id, dest_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT origin_id, dest_id, min(lat) AS min_lat, min(lon) AS min_lon, max(lat) AS max_lat, max(lon) AS max_lon,
       arg_min(lat, seq) AS first_lat, arg_min(lon, seq) AS first_lon,
       arg_max(lat, seq) AS last_lat, arg_max(lon, seq) AS last_lon
FROM vertices GROUP BY origin_id, dest_id
UNION ALL
SELECT NULL, NULL, min(lat), min(lon), max(lat), max(lon), NULL, NULL, NULL, NULL
FROM vertices HAVING count(*) > 0

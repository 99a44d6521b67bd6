-- Records with a usable start per file month and lag (file month minus start month).
WITH t AS (
  SELECT TRY_CAST(split_part(file_path, '/', 1) AS INTEGER) AS year,
         TRY_CAST(split_part(file_path, '/', 2) AS INTEGER) AS month,
         try_cast(regexp_extract(started_at, '^(\d{4}-\d{2}-\d{2})[ T]\d{2}:\d{2}:\d{2}', 1) || ' ' ||
                  regexp_extract(started_at, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) AS sl
  FROM trips
)
SELECT year, month, CAST(year * 12 + month - (year(sl) * 12 + month(sl)) AS INTEGER) AS lag_months,
       count(*) AS trips
FROM t WHERE sl IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY 1, 2, 3

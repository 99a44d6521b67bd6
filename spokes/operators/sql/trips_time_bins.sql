-- Trips with a strict yyyy-MM-dd[ T]HH:mm:ss start, binned as written.
SELECT file_path, rec_index, sl AS started_local,
       strftime(sl, '%Y') AS period_year, strftime(sl, '%Y-%m') AS period_month,
       strftime(sl, '%Y-%m-%d') AS period_day, CAST(hour(sl) AS INTEGER) AS hour
FROM (SELECT file_path, rec_index,
             try_cast(regexp_extract(started_at, '^(\d{4}-\d{2}-\d{2})[ T]\d{2}:\d{2}:\d{2}', 1) || ' ' ||
                      regexp_extract(started_at, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1)
                      AS TIMESTAMP) AS sl
      FROM trips)
WHERE sl IS NOT NULL

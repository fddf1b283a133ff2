WITH content AS (SELECT file_name, string_agg(line_no || ':' || value, chr(10) ORDER BY line_no) AS body FROM sales_feed GROUP BY file_name),
     ranked AS (SELECT c.file_name, row_number() OVER (PARTITION BY body ORDER BY f.delivered_at IS NULL, f.delivered_at, encode(c.file_name)) AS rk
                FROM content c LEFT JOIN feed_files f USING (file_name)),
     kept AS (SELECT * FROM sales_feed WHERE file_name IN (SELECT file_name FROM ranked WHERE rk = 1))
SELECT city, year, sum(price) AS total FROM @kept_sales@ s WHERE year IS NOT NULL GROUP BY city, year
ORDER BY encode(city || '_' || year)

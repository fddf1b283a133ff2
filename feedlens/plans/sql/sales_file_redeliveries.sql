WITH content AS (SELECT file_name, string_agg(line_no || ':' || value, chr(10) ORDER BY line_no) AS body, count(*) AS lines
                 FROM sales_feed GROUP BY file_name),
     ranked AS (SELECT c.*, row_number() OVER (PARTITION BY body ORDER BY f.delivered_at IS NULL, f.delivered_at, encode(c.file_name)) AS rk,
                       first_value(c.file_name) OVER (PARTITION BY body ORDER BY f.delivered_at IS NULL, f.delivered_at, encode(c.file_name)) AS original_file
                FROM content c LEFT JOIN feed_files f USING (file_name))
SELECT file_name, original_file, lines FROM ranked WHERE rk > 1

SELECT 'sales' AS feed, file_name, line_no, CASE WHEN suffix(value, chr(13)) THEN substr(value, 1, length(value) - 1) ELSE value END AS value FROM sales_feed
UNION ALL
SELECT 'access', file_name, line_no, CASE WHEN suffix(value, chr(13)) THEN substr(value, 1, length(value) - 1) ELSE value END FROM access_feed

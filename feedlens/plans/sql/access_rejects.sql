SELECT file_name, line_no, value,
       CASE WHEN m = '' THEN 'pattern' WHEN TRY_CAST(t[9] AS INTEGER) IS NULL THEN 'status' ELSE 'size' END AS reason
FROM (SELECT *, string_split(m, ' ') AS t FROM (
        SELECT file_name, line_no, value, regexp_extract(value, '^(\S+) - (\S+) \[(\S+ \+\d{4})\] "(\S+) (\S+) (\S+)" (\d+) (\S+)', 0) AS m
        FROM access_feed) a) b
WHERE m = '' OR TRY_CAST(t[9] AS INTEGER) IS NULL
   OR NOT (t[10] = '-' OR (regexp_full_match(t[10], '[+-]?[0-9]+') AND TRY_CAST(t[10] AS BIGINT) IS NOT NULL))

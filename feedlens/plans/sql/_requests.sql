-- Typed requests: one match of the common-log prefix, status as INT, size '-' = 0 or a signed BIGINT.
SELECT file_name, line_no, ingest_ts, ip, date_time, method, resource, status, response_size, rest
FROM (
  SELECT file_name, line_no, ingest_ts,
         t[1] AS ip,
         substr(t[4], 2) || ' ' || substr(t[5], 1, 5) AS date_time,
         substr(t[6], 2) AS method,
         t[7] AS resource,
         TRY_CAST(t[9] AS INTEGER) AS status,
         CASE WHEN t[10] = '-' THEN 0::BIGINT
              WHEN regexp_full_match(t[10], '[+-]?[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS response_size,
         substr(value, length(m) + 1) AS rest
  FROM (
    SELECT *, string_split(m, ' ') AS t
    FROM (SELECT file_name, line_no, ingest_ts, value,
                 regexp_extract(value, '^(\S+) - (\S+) \[(\S+ \+\d{4})\] "(\S+) (\S+) (\S+)" (\d+) (\S+)', 0) AS m
          FROM access_feed) a
    WHERE m <> ''
  ) b
) c
WHERE status IS NOT NULL AND response_size IS NOT NULL

-- Typed sale rows: strip U+0000-U+0020 at both ends, drop blank and 'date...' lines, split on
-- whitespace runs, token 3 as a decimal price (else 0.0), year from an ISO date or four leading digits.
SELECT file_name, line_no,
       CASE WHEN n >= 4 THEN t[1] END AS date_raw,
       CASE WHEN n >= 4 THEN t[2] ELSE 'UNKNOWN' END AS city,
       CASE WHEN n >= 4 THEN t[3] END AS product,
       CASE WHEN n >= 4 THEN coalesce(CASE WHEN regexp_full_match(t[4], '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
                                          THEN TRY_CAST(regexp_replace(t[4], '[fFdD]$', '') AS DOUBLE) END, 0.0)
            ELSE 0.0 END AS price,
       CASE WHEN n >= 4 THEN coalesce(
                CASE WHEN regexp_full_match(t[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(year(TRY_CAST(t[1] AS DATE)) AS VARCHAR) END,
                CASE WHEN regexp_matches(t[1], '^[0-9]{4}') THEN substr(t[1], 1, 4) END) END AS year
FROM (
  SELECT file_name, line_no, t, len(t) AS n
  FROM (
    SELECT file_name, line_no, regexp_split_to_array(s, '[ \t\n\x0B\f\r]+') AS t
    FROM (SELECT file_name, line_no, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM kept) a
    WHERE s <> '' AND NOT starts_with(lower(s), 'date')
  ) b
) c

WITH lines AS (SELECT file_name, count(*) AS lines, count(*) - count(DISTINCT line_no) AS repeats FROM access_feed GROUP BY file_name),
     parsed AS (SELECT file_name, count(*) AS parsed FROM @requests@ r GROUP BY file_name),
     west AS (SELECT file_name, count(*) AS west_offset FROM (
                SELECT file_name, regexp_extract(regexp_replace(value, '^(\S+ - \S+ \[\S+) -([0-9]{4}\] ")', '\1 +\2'),
                         '^(\S+) - (\S+) \[(\S+ \+\d{4})\] "(\S+) (\S+) (\S+)" (\d+) (\S+)', 0) AS m
                FROM access_feed WHERE regexp_matches(value, '^(\S+ - \S+ \[\S+) -([0-9]{4}\] ")')) w
              WHERE m <> '' AND TRY_CAST(string_split(m, ' ')[9] AS INTEGER) IS NOT NULL
                AND (string_split(m, ' ')[10] = '-' OR (regexp_full_match(string_split(m, ' ')[10], '[+-]?[0-9]+')
                     AND TRY_CAST(string_split(m, ' ')[10] AS BIGINT) IS NOT NULL))
              GROUP BY file_name)
SELECT l.file_name, f.host, l.lines, coalesce(p.parsed, 0) AS parsed, l.lines - coalesce(p.parsed, 0) AS dropped, l.repeats,
       coalesce(w.west_offset, 0) AS west_offset
FROM lines l LEFT JOIN parsed p USING (file_name) LEFT JOIN west w USING (file_name) LEFT JOIN feed_files f USING (file_name)

WITH lines AS (SELECT file_name, count(*) AS lines FROM access_feed GROUP BY file_name),
     req AS (SELECT file_name, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors FROM @requests@ r GROUP BY file_name),
     f AS (SELECT l.file_name, l.lines, coalesce(q.requests, 0) AS requests, coalesce(q.errors, 0) AS errors, ff.host
           FROM lines l LEFT JOIN req q USING (file_name) LEFT JOIN feed_files ff USING (file_name))
SELECT host, sum(lines)::BIGINT AS lines, sum(requests)::BIGINT AS requests, sum(errors)::BIGINT AS errors,
       CASE WHEN sum(requests) > 0 THEN sum(errors) * 100.0 / sum(requests) END AS error_pct
FROM f GROUP BY host

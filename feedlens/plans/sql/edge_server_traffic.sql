WITH l AS (SELECT nullif(regexp_extract(file_name, '([^/]+)/[^/]*$', 1), '') AS server, count(*) AS lines FROM access_feed GROUP BY 1),
     r AS (SELECT nullif(regexp_extract(file_name, '([^/]+)/[^/]*$', 1), '') AS server, count(*) AS requests,
                  count(*) FILTER (WHERE status >= 400) AS errors, sum(response_size) AS bytes FROM @requests@ q GROUP BY 1)
SELECT server, lines, coalesce(requests, 0) AS requests, coalesce(errors, 0) AS errors, bytes FROM l LEFT JOIN r USING (server)

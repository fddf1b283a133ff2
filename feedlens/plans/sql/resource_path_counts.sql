SELECT split_part(resource, '?', 1) AS path, count(*) AS requests, count(DISTINCT resource) AS variants,
       count(*) FILTER (WHERE status >= 400) AS errors
FROM @requests@ r GROUP BY 1

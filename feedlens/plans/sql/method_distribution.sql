SELECT method, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors FROM @requests@ r GROUP BY method

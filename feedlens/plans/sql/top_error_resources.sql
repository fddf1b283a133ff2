SELECT resource, count(*) FILTER (WHERE status >= 400) AS errors, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) * 100.0 / count(*) AS error_pct
FROM @requests@ r GROUP BY resource HAVING count(*) FILTER (WHERE status >= 400) > 0
ORDER BY errors DESC, resource LIMIT 10

SELECT resource, count(*) AS requests FROM @requests@ r GROUP BY resource ORDER BY requests DESC, resource LIMIT 5

WITH r AS (SELECT * FROM @requests@ q),
     s AS (SELECT count(*) AS n, count(*) FILTER (WHERE status >= 400) AS e FROM r)
SELECT 'stats' AS section, 'total_requests' AS key, CAST(n AS DOUBLE) AS value FROM s
UNION ALL SELECT 'stats', 'total_errors', CAST(e AS DOUBLE) FROM s
UNION ALL SELECT 'stats', 'error_pct', coalesce(e * 100.0 / nullif(n, 0), 0.0) FROM s
UNION ALL (SELECT 'top_ips', ip, CAST(count(*) AS DOUBLE) FROM r GROUP BY ip ORDER BY count(*) DESC, ip LIMIT 5)
UNION ALL (SELECT 'top_resources', resource, CAST(count(*) AS DOUBLE) FROM r GROUP BY resource ORDER BY count(*) DESC, resource LIMIT 5)
UNION ALL SELECT 'status', CAST(status AS VARCHAR), CAST(count(*) AS DOUBLE) FROM r GROUP BY status

WITH c AS (SELECT CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END AS status_class, count(*) AS requests
           FROM @requests@ r GROUP BY 1)
SELECT status_class, requests, requests * 100.0 / (SELECT sum(requests) FROM c) AS pct FROM c

SELECT resource,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS s2xx, count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS s3xx,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS s4xx, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS s5xx,
       count(*) FILTER (WHERE status < 200 OR status > 599) AS other
FROM @requests@ r GROUP BY resource

SELECT count(*) AS total_requests, count(*) FILTER (WHERE status >= 400) AS total_errors,
       coalesce(count(*) FILTER (WHERE status >= 400) * 100.0 / nullif(count(*), 0), 0.0) AS error_pct
FROM (SELECT DISTINCT file_name, line_no, status FROM @requests@ r) d

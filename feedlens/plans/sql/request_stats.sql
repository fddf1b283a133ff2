SELECT count(*) AS total_requests, count(*) FILTER (WHERE status >= 400) AS total_errors,
       coalesce(100.0 * count(*) FILTER (WHERE status >= 400) / nullif(count(*), 0), 0.0) AS error_pct
FROM @requests@ r

SELECT date_trunc('minute', event_ts) AS minute, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors, count(*) FILTER (WHERE status >= 400) * 100.0 / count(*) AS error_pct
FROM @timed@ t WHERE event_ts IS NOT NULL GROUP BY 1

SELECT ip, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       count(*) FILTER (WHERE status >= 400) * 100.0 / count(*) AS error_pct, count(DISTINCT resource) AS resources,
       sum(response_size) AS bytes, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM @timed@ t GROUP BY ip

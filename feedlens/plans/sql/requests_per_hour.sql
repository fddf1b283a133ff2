SELECT date_trunc('hour', event_ts) AS hour, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors, sum(response_size) AS bytes
FROM @timed@ t WHERE event_ts IS NOT NULL GROUP BY 1

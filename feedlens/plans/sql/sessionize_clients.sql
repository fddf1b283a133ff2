SELECT ip, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS requests,
       count(DISTINCT resource) AS resources, count(*) FILTER (WHERE status >= 400) AS errors
FROM @sessions@ s GROUP BY ip, sid

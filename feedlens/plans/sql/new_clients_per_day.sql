SELECT CAST(f AS DATE) AS day, count(*) AS new_clients FROM (SELECT ip, min(event_ts) AS f FROM @timed@ t WHERE event_ts IS NOT NULL GROUP BY ip) x GROUP BY 1

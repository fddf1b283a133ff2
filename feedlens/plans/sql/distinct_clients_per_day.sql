SELECT CAST(event_ts AS DATE) AS day, count(DISTINCT ip) AS clients, count(*) AS requests FROM @timed@ t WHERE event_ts IS NOT NULL GROUP BY 1

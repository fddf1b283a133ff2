WITH lab AS (SELECT ip, arg_min(label, (-epoch_us(labeled_at), CASE WHEN label = 'bot' THEN 0 ELSE 1 END, source IS NULL, source)) AS label
             FROM client_labels GROUP BY ip),
     t AS (SELECT CAST(event_ts AS DATE) AS day, ip FROM @timed@ x WHERE event_ts IS NOT NULL)
SELECT day, count(*) FILTER (WHERE label = 'bot') AS bot_requests, count(*) FILTER (WHERE label = 'human') AS human_requests,
       count(*) FILTER (WHERE label IS NULL OR label NOT IN ('bot', 'human')) AS unlabeled_requests,
       count(*) FILTER (WHERE label = 'bot') * 100.0 / count(*) AS bot_pct
FROM t LEFT JOIN lab USING (ip) GROUP BY day

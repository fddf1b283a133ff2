WITH m AS (SELECT date_trunc('minute', event_ts) AS minute, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS se
           FROM @timed@ t WHERE event_ts IS NOT NULL GROUP BY 1),
     all_minutes AS (SELECT unnest(generate_series((SELECT min(minute) FROM m), (SELECT max(minute) FROM m), INTERVAL 1 MINUTE)) AS minute),
     s AS (SELECT a.minute, coalesce(m.se, 0) AS se FROM all_minutes a LEFT JOIN m USING (minute)),
     w AS (SELECT minute, se, count(*) OVER p AS n, avg(se) OVER p AS mean, stddev_pop(se) OVER p AS sd
           FROM s WINDOW p AS (ORDER BY minute ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT minute, se AS server_errors, mean AS baseline_mean, sd AS baseline_sd FROM w
WHERE n = 60 AND se >= 10 AND se > mean + 3 * sd

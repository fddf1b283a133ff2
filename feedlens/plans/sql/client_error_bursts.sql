-- Every error asks how many errors of its address follow within ten minutes.
WITH e AS MATERIALIZED (SELECT ip, resource, event_ts FROM @timed@ t WHERE status >= 400 AND event_ts IS NOT NULL),
     b AS (SELECT *, count(*) OVER (PARTITION BY ip ORDER BY epoch_us(event_ts) RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING) AS n FROM e),
     p AS (SELECT ip, count(*) AS errors, max(n) AS peak, arg_max(event_ts, (n, -epoch_us(event_ts))) AS burst_start FROM b GROUP BY ip)
SELECT ip, errors, peak, burst_start, count(DISTINCT resource) AS resources
FROM p JOIN e USING (ip) WHERE event_ts >= burst_start AND event_ts < burst_start + INTERVAL 10 MINUTES GROUP BY ALL

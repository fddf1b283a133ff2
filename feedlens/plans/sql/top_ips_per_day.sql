WITH c AS (SELECT CAST(event_ts AS DATE) AS day, ip, count(*) AS requests FROM @timed@ t WHERE event_ts IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, ip, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, ip) AS rank FROM c) x WHERE rank <= 5

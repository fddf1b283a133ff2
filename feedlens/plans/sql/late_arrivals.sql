SELECT CAST(event_ts AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 3600000000) AS late,
       CAST(floor(max(epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM @timed@ t WHERE event_ts IS NOT NULL GROUP BY 1

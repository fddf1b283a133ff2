-- Sessions by brute force: one window per address over all its requests, a new session after a gap over 30 minutes.
SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY ip ORDER BY event_ts, file_name, line_no, path ROWS UNBOUNDED PRECEDING) AS sid
FROM (SELECT *, lag(event_ts) OVER (PARTITION BY ip ORDER BY event_ts, file_name, line_no, path) AS prev,
             lag(path) OVER (PARTITION BY ip ORDER BY event_ts, file_name, line_no, path) AS prev_path
      FROM (SELECT *, split_part(resource, '?', 1) AS path FROM @timed@ t WHERE event_ts IS NOT NULL) a) b

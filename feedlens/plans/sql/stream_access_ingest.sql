SELECT DISTINCT file_name, line_no, ip, method, resource, status, response_size, event_ts, ingest_ts FROM @timed@ t

SELECT file_name, line_no, ip, method, resource, status, response_size, event_ts, CAST(event_ts AS DATE) AS day FROM @timed@ t

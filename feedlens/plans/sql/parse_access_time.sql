SELECT file_name, line_no, ip, method, resource, status, response_size, event_ts FROM @timed@ t

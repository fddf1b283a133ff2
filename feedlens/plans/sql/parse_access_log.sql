SELECT file_name, line_no, ip, date_time, method, resource, status, response_size FROM @requests@ r

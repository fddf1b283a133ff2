SELECT file_name, line_no, arg_min(value, ingest_ts) AS value, min(ingest_ts) AS ingest_ts FROM access_feed GROUP BY file_name, line_no

SELECT prev_path AS from_path, path AS to_path, count(*) AS transitions, count(DISTINCT (ip, sid)) AS sessions
FROM (SELECT *, lag(sid) OVER (PARTITION BY ip ORDER BY event_ts, file_name, line_no, path) AS prev_sid FROM @sessions@ s) x
WHERE prev_sid = sid GROUP BY 1, 2

WITH s AS (SELECT * FROM @sessions@ x),
     per AS (SELECT ip, sid, arg_min(path, (event_ts, file_name, line_no, path)) AS entry_path,
                    bool_or(path IN ('/checkout', '/orders') OR starts_with(path, '/checkout/') OR starts_with(path, '/orders/')) AS converted
             FROM s GROUP BY ip, sid)
SELECT entry_path, count(*) AS sessions, count(*) FILTER (WHERE converted) AS converted,
       count(*) FILTER (WHERE converted) * 100.0 / count(*) AS conversion_pct
FROM per GROUP BY entry_path

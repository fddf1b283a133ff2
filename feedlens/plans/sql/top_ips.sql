SELECT ip, count(*) AS requests FROM @requests@ r GROUP BY ip ORDER BY requests DESC, ip LIMIT 5

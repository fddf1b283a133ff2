SELECT CASE WHEN regexp_matches(rest, '^ "[^"]*" "[^"]*"$') THEN regexp_extract(rest, '^ "([^"]*)" "([^"]*)"$', 2) END AS agent,
       count(*) AS requests, count(DISTINCT ip) AS clients
FROM @requests@ r GROUP BY 1

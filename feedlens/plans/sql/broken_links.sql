WITH r AS (SELECT t.*, CASE WHEN regexp_matches(rest, '^ "[^"]*"') THEN regexp_extract(rest, '^ "([^"]*)"', 1) END AS ref FROM @timed@ t)
SELECT regexp_extract(ref, '^[^?#]*') AS page, split_part(resource, '?', 1) AS target, count(*) AS requests,
       count(*) FILTER (status = 404) AS missing, count(DISTINCT ip) FILTER (status = 404) AS clients,
       max(event_ts) FILTER (status = 404) AS last_missing, max(event_ts) FILTER (status < 400) AS last_found
FROM r WHERE instr(ref, '://') > 0 GROUP BY 1, 2 HAVING count(*) FILTER (status = 404) > 0

WITH r AS (SELECT CASE WHEN regexp_matches(rest, '^ "[^"]*"') THEN regexp_extract(rest, '^ "([^"]*)"', 1) END AS ref FROM @requests@ q),
     h AS (SELECT CASE WHEN instr(ref, '://') > 0 THEN lower(regexp_extract(ref, '://([^/?#:]*)', 1)) END AS referrer_host FROM r)
SELECT referrer_host, count(*) AS requests FROM h WHERE referrer_host IS NOT NULL AND referrer_host <> ''
GROUP BY 1 ORDER BY requests DESC, referrer_host LIMIT 10

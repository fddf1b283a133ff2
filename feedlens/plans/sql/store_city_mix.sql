WITH p AS (SELECT nullif(regexp_extract(file_name, '([^/]+)/[^/]*$', 1), '') AS store, city, count(*) AS lines, sum(price) AS total
           FROM @parsed_sales@ s GROUP BY 1, 2)
SELECT store, city, lines, total,
       CASE WHEN sum(total) OVER (PARTITION BY store) <> 0 THEN total / sum(total) OVER (PARTITION BY store) * 100 END AS share_pct
FROM p

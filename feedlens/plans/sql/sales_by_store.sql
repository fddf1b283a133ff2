SELECT nullif(regexp_extract(file_name, '([^/]+)/[^/]*$', 1), '') AS store, count(*) AS lines, sum(price) AS total
FROM @parsed_sales@ s GROUP BY 1

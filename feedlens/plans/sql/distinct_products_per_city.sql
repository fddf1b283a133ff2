SELECT city, count(DISTINCT product) AS products, count(*) AS lines FROM @parsed_sales@ s WHERE product IS NOT NULL GROUP BY city

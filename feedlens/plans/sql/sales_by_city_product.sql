SELECT city, product, count(*) AS lines, sum(price) AS total FROM @parsed_sales@ s WHERE product IS NOT NULL GROUP BY city, product

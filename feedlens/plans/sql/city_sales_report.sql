SELECT city, sum(price) AS total FROM @parsed_sales@ s GROUP BY city

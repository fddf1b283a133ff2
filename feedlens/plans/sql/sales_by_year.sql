SELECT year, count(*) AS lines, sum(price) AS total FROM @parsed_sales@ s WHERE year IS NOT NULL GROUP BY year

SELECT city, year, sum(price) AS total FROM @parsed_sales@ s WHERE year IS NOT NULL GROUP BY city, year
ORDER BY encode(city || '_' || year)

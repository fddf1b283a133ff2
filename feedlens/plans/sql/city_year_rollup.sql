SELECT 'city_year' AS level, city, year, sum(price) AS total FROM @parsed_sales@ s WHERE year IS NOT NULL GROUP BY city, year
UNION ALL
SELECT 'city', city, NULL, sum(price) FROM @parsed_sales@ s WHERE year IS NOT NULL GROUP BY city
UNION ALL
SELECT 'all', NULL, NULL, sum(price) FROM @parsed_sales@ s WHERE year IS NOT NULL HAVING count(*) > 0

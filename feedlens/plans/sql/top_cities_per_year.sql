WITH t AS (SELECT city, year, sum(price) AS total FROM @parsed_sales@ s WHERE year IS NOT NULL GROUP BY city, year)
SELECT year, CAST(rk AS INTEGER) AS rank, city, total FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total DESC, city) AS rk FROM t) x WHERE rk <= 3

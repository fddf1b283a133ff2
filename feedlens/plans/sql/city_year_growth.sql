WITH t AS (SELECT city, year, sum(price) AS total FROM @parsed_sales@ s WHERE year IS NOT NULL GROUP BY city, year),
     y AS (SELECT *, CAST(year AS INTEGER) AS yi FROM t WHERE regexp_full_match(year, '[0-9]{4}'))
SELECT a.city, a.year, a.total, b.total AS prev_total,
       CASE WHEN b.total IS NOT NULL AND b.total <> 0 THEN (a.total - b.total) / abs(b.total) * 100 END AS growth_pct
FROM y a LEFT JOIN y b ON a.city = b.city AND b.yi = a.yi - 1

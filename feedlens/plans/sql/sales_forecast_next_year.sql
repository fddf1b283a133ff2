WITH t AS (SELECT city, CAST(year AS INTEGER) AS x, sum(price) AS y FROM @parsed_sales@ s
           WHERE year IS NOT NULL AND regexp_full_match(year, '[0-9]{4}') GROUP BY city, year)
SELECT city, regr_slope(y, x) AS slope, CAST(max(x) + 1 AS INTEGER) AS forecast_year,
       regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1) AS forecast
FROM t GROUP BY city HAVING count(*) >= 2

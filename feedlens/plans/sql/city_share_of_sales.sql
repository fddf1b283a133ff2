WITH c AS (SELECT city, sum(price) AS total FROM @parsed_sales@ s GROUP BY city)
SELECT city, total, CASE WHEN (SELECT sum(total) FROM c) <> 0 THEN total / (SELECT sum(total) FROM c) * 100 END AS share_pct FROM c

WITH c AS (SELECT city, count(*) AS n FROM @parsed_sales@ s WHERE product IS NOT NULL GROUP BY city)
SELECT lower(nfc_normalize(city)) AS folded, list_sort(list(city ORDER BY encode(city))) AS variants, sum(n)::BIGINT AS lines
FROM c GROUP BY 1 HAVING count(*) >= 2

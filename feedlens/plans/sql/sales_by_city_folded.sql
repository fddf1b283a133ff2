SELECT lower(nfc_normalize(city)) AS city, count(*) AS lines, sum(price) AS total FROM @parsed_sales@ s GROUP BY 1

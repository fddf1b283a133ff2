SELECT city, count(*) AS refunds, sum(price) AS refund_total FROM @parsed_sales@ s WHERE price < 0 GROUP BY city

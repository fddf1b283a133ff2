SELECT * FROM @parsed_sales@ s

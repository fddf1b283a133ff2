SELECT d AS day, count(*) AS lines, sum(price) AS total, count(*) FILTER (WHERE price < 0) AS refunds
FROM (SELECT *, CASE WHEN regexp_full_match(date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_raw AS DATE) END AS d FROM @parsed_sales@ s) x
WHERE d IS NOT NULL GROUP BY d

WITH l AS (SELECT regexp_split_to_array(s, '[ \t\n\x0B\f\r]+') AS t
           FROM (SELECT regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM sales_feed) a),
     p AS (SELECT t[2] AS city, list_filter(t[4:], lambda x: regexp_full_match(x, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')) AS numbers, t[4] AS fourth
           FROM l WHERE len(t) > 4 AND NOT starts_with(lower(t[1]), 'date')),
     m AS (SELECT city, count(*) AS lines, sum(CAST(regexp_replace(numbers[1], '[fFdD]$', '') AS DOUBLE)) AS missed_total
           FROM p WHERE len(numbers) > 0 AND NOT regexp_full_match(fourth, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') GROUP BY city)
SELECT city, lines, missed_total, total FROM m JOIN (SELECT city, sum(price) AS total FROM @parsed_sales@ s GROUP BY city) c USING (city)

WITH c AS (
  SELECT file_name, s, t, CASE WHEN s = '' THEN 0 ELSE len(t) END AS n
  FROM (SELECT *, regexp_split_to_array(s, '[ \t\n\x0B\f\r]+') AS t
        FROM (SELECT *, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM sales_feed) a) b),
 f AS (SELECT *, s <> '' AND NOT starts_with(lower(s), 'date') AND n >= 4 AS is_full,
              regexp_full_match(t[4], '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') AS price_ok,
              (regexp_full_match(t[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(t[1] AS DATE) IS NOT NULL) OR regexp_matches(t[1], '^[0-9]{4}') AS has_year
       FROM c)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE s = '') AS blank,
       count(*) FILTER (WHERE s <> '' AND starts_with(lower(s), 'date')) AS header,
       count(*) FILTER (WHERE s <> '' AND NOT starts_with(lower(s), 'date') AND n < 4) AS short,
       count(*) FILTER (WHERE is_full AND NOT price_ok) AS bad_price, count(*) FILTER (WHERE is_full AND NOT has_year) AS no_year,
       count(*) FILTER (WHERE is_full AND price_ok AND has_year) AS clean
FROM f GROUP BY file_name

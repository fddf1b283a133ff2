WITH c AS (
  SELECT file_name, line_no, value, s, t, CASE WHEN s = '' THEN 0 ELSE len(t) END AS n
  FROM (SELECT *, regexp_split_to_array(s, '[ \t\n\x0B\f\r]+') AS t
        FROM (SELECT *, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM sales_feed) a) b)
SELECT file_name, line_no, value,
       CASE WHEN s = '' THEN 'blank' WHEN starts_with(lower(s), 'date') THEN 'header' WHEN n < 4 THEN 'short'
            WHEN NOT (regexp_full_match(t[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(t[1] AS DATE) IS NOT NULL)
                 AND NOT regexp_matches(t[1], '^[0-9]{4}') THEN 'bad_date'
            WHEN NOT regexp_full_match(t[4], '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN 'bad_price' END AS reason
FROM c WHERE reason IS NOT NULL

WITH lab AS (SELECT ip, arg_min(label, (-epoch_us(labeled_at), CASE WHEN label = 'bot' THEN 0 ELSE 1 END, source IS NULL, source)) AS label
             FROM client_labels GROUP BY ip),
     per AS (SELECT ip, split_part(resource, '?', 1) AS path, count(*) AS n FROM @requests@ r GROUP BY 1, 2)
SELECT path, sum(n)::BIGINT AS requests, count(*) AS clients
FROM per JOIN lab USING (ip) WHERE label = 'bot' GROUP BY path ORDER BY requests DESC, path LIMIT 10

SELECT ip, pick.label AS label, pick.source AS source, pick.labeled_at AS labeled_at, labels, conflicting
FROM (
  SELECT ip, arg_min({'label': label, 'source': source, 'labeled_at': labeled_at}, k) AS pick, count(*) AS labels,
         bool_or(label = 'bot') AND bool_or(label = 'human') AS conflicting
  FROM (SELECT *, (-epoch_us(labeled_at), CASE WHEN label = 'bot' THEN 0 ELSE 1 END, source IS NULL, source) AS k FROM client_labels) l
  GROUP BY ip) g

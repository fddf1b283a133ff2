SELECT status, count(*) AS requests FROM @requests@ r GROUP BY status ORDER BY status

SELECT resource, count(*) AS requests, sum(response_size) AS total_bytes, max(response_size) AS max_bytes FROM @requests@ r GROUP BY resource

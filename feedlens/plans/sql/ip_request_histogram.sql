WITH c AS (SELECT ip, count(*) AS n FROM @requests@ r GROUP BY ip)
SELECT CAST(1 AS BIGINT) << (bit_length(bin(n)) // 8 - 1) AS band_low, count(*) AS clients, sum(n) AS requests FROM c GROUP BY 1

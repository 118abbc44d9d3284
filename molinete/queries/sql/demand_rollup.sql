SELECT grouping(prov, tipo_transporte, month)::INT AS level, prov AS provincia, tipo_transporte,
       month, count(*) AS n_rows, sum(cantidad)::BIGINT AS trips,
       count(DISTINCT (empresa, linea)) FILTER (empresa IS NOT NULL AND linea IS NOT NULL) AS routes
FROM rides
GROUP BY CUBE (prov, tipo_transporte, month)
HAVING n_rows > 0

SELECT prov AS provincia, month,
       row_number() OVER (league ORDER BY trips DESC, empresa, linea)::INT AS position,
       empresa, linea, trips,
       CASE WHEN sum(trips) OVER league > 0 THEN trips / sum(trips) OVER league END AS share
FROM (SELECT prov, month, empresa, linea, sum(cantidad)::BIGINT AS trips FROM rides GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
WINDOW league AS (PARTITION BY prov, month)
QUALIFY position <= 10

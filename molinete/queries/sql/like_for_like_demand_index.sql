WITH RECURSIVE cells AS MATERIALIZED (
    SELECT prov, empresa, linea, fecha, sum(cantidad) AS trips
    FROM rides
    WHERE prov IS NOT NULL AND empresa IS NOT NULL AND linea IS NOT NULL
      AND year(fecha) = 2024 AND cantidad > 0
    GROUP BY ALL
),
fit AS (
    SELECT 0 AS pass, prov, fecha, count(*) AS routes, 1::DOUBLE AS day_index
    FROM cells
    GROUP BY prov, fecha
    UNION ALL
    SELECT pass + 1, prov, fecha, count(*), sum(trips) / sum(route_level)
    FROM (SELECT *, sum(trips) OVER route / sum(day_index) OVER route AS route_level
          FROM cells JOIN fit USING (prov, fecha)
          WHERE pass < 10
          WINDOW route AS (PARTITION BY prov, empresa, linea))
    GROUP BY pass, prov, fecha
)
SELECT prov AS provincia, fecha, routes,
       day_index / avg(day_index) OVER (PARTITION BY prov) AS demand_index
FROM fit
WHERE pass = 10

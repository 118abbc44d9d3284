WITH scored AS (
    SELECT d.month, d.trips, max(e.trips) FILTER (gap = 7)::DOUBLE AS last_week,
           avg(e.trips) AS four_weeks
    FROM (SELECT *, unnest([7, 14, 21, 28]) AS gap FROM route_days) d
    JOIN route_days e ON e.empresa = d.empresa AND e.linea = d.linea AND e.fecha = d.fecha - gap
    GROUP BY d.empresa, d.linea, d.fecha, d.month, d.trips
    HAVING count(*) = 4
)
SELECT method, month, count(*) AS n, avg(abs(predicted - trips)) AS mae,
       sqrt(avg((predicted - trips) ^ 2)) AS rmse,
       sum(abs(predicted - trips)) / nullif(sum(abs(trips)), 0) AS wape
FROM scored UNPIVOT (predicted FOR method IN (last_week, four_weeks))
GROUP BY ALL

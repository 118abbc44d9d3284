SELECT provincia, d.fecha, d.trips,
       avg(e.trips) FILTER (e.fecha > d.fecha - 7) AS avg_7d,
       max(e.trips) FILTER (e.fecha = d.fecha - 7) AS trips_week_before,
       sum(e.trips)::BIGINT AS running_trips
FROM province_days d JOIN province_days e USING (provincia)
WHERE e.fecha <= d.fecha
GROUP BY ALL

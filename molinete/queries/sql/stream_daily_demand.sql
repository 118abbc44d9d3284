SELECT prov AS provincia, fecha, count(*) AS n_rows, coalesce(sum(cantidad), 0)::BIGINT AS trips,
       coalesce(sum(cantidad) FILTER (dato_preliminar = 'SI'), 0)::BIGINT AS preliminary_trips
FROM rides
WHERE fecha IS NOT NULL
GROUP BY prov, fecha

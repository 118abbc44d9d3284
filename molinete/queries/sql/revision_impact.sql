WITH compared AS (
    SELECT w.update_id, w.prov, w.fecha, w.cantidad AS new_trips,
           count(r.fecha) AS old_rows, sum(r.cantidad) AS old_trips
    FROM winners w
    LEFT JOIN rides r ON r.fecha = w.fecha
        AND r.empresa IS NOT DISTINCT FROM w.empresa AND r.linea IS NOT DISTINCT FROM w.linea
        AND r.provincia IS NOT DISTINCT FROM w.provincia
        AND r.municipio IS NOT DISTINCT FROM w.municipio
    GROUP BY ALL
)
SELECT prov AS provincia, date_trunc('month', fecha)::DATE AS month,
       count(*) FILTER (old_rows > 0) AS keys_revised, count(*) FILTER (old_rows = 0) AS keys_added,
       coalesce(sum(old_trips), 0)::BIGINT AS trips_before,
       coalesce(sum(new_trips), 0)::BIGINT AS trips_after
FROM compared
GROUP BY ALL

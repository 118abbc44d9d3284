WITH spanish_points AS (
    SELECT prov_spanish, muni_spanish, lat, lon
    FROM gazetteer
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prov_spanish, muni_spanish ORDER BY lat, lon) = 1
),
february AS (
    SELECT * FROM answered WHERE start_date = '2024-02-01' AND end_date = '2024-02-29' AND is_first
)
SELECT fecha, empresa, linea, tipo_transporte, provincia, municipio, cantidad,
       tmax, tmin, precip, viento, coalesce(flag, 0) AS is_feriado, tipo_feriado, nombre_feriado
FROM landed_rides
LEFT JOIN spanish_points USING (prov_spanish, muni_spanish)
LEFT JOIN february USING (lat, lon, fecha)
LEFT JOIN holidays USING (fecha)

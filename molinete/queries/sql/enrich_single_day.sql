WITH day_rides AS (SELECT * FROM landed_rides WHERE fecha = '2024-01-15'),
day_weather AS (
    SELECT prov AS provincia_y, muni AS municipio_y, fecha, tmax, tmin, precip, viento
    FROM (SELECT DISTINCT provincia, municipio, prov, muni FROM day_rides)
    JOIN centroids USING (prov, muni)
    JOIN answered USING (lat, lon)
    WHERE start_date = '2024-01-15' AND end_date = start_date AND position = 1
)
SELECT r.fecha, empresa, linea, tipo_transporte, provincia AS provincia_x, municipio AS municipio_x,
       cantidad, provincia_y, municipio_y, tmax, tmin, precip, viento, h.fecha AS fecha_feriado,
       tipo_feriado AS tipo, nombre_feriado AS nombre, coalesce(flag, 0) AS is_feriado
FROM day_rides r
LEFT JOIN day_weather w ON w.fecha = r.fecha
LEFT JOIN holidays h ON h.fecha = r.fecha

WITH day_weather AS (
    SELECT prov AS provincia_y, muni AS municipio_y, fecha, tmax, tmin, precip, viento
    FROM spelled
    JOIN centroids USING (prov, muni)
    JOIN answered USING (lat, lon)
    WHERE start_date = '2024-01-01' AND end_date = start_date AND position = 1
)
SELECT fecha, empresa, linea, tipo_transporte, provincia AS provincia_x, municipio AS municipio_x,
       cantidad, provincia_y, municipio_y, tmax, tmin, precip, viento, nombre_feriado AS nombre
FROM rides
LEFT JOIN day_weather USING (fecha)
LEFT JOIN holidays USING (fecha)

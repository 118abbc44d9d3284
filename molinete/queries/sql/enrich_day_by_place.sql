SELECT fecha, empresa, linea, tipo_transporte, provincia, municipio, cantidad,
       tmax, tmin, precip, viento, coalesce(flag, 0) AS is_feriado, tipo_feriado, nombre_feriado
FROM rides
LEFT JOIN weather USING (fecha, prov, muni)
LEFT JOIN holidays USING (fecha)
WHERE fecha = '2024-01-15'

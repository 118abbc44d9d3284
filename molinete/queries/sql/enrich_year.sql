SELECT fecha, empresa, linea, tipo_transporte, provincia, municipio, cantidad,
       tmax, tmin, precip, viento, coalesce(flag, 0) AS is_feriado, tipo_feriado, nombre_feriado
FROM landed_rides
LEFT JOIN points USING (prov, muni)
LEFT JOIN (SELECT * FROM year_readings WHERE is_first) USING (lat, lon, fecha)
LEFT JOIN holidays USING (fecha)

SELECT fecha, empresa, linea, tipo_transporte, r.provincia, r.municipio, cantidad,
       tmax, tmin, precip, viento, coalesce(flag, 0) AS is_feriado, tipo_feriado, nombre_feriado
FROM landed_rides r
LEFT JOIN stored USING (fecha, prov_sql, muni_sql)
LEFT JOIN holidays USING (fecha)

SELECT fecha, empresa, linea, tipo_transporte, r.provincia, r.municipio, cantidad,
       tmax, tmin, precip, viento
FROM rides r JOIN stored USING (fecha, prov_sql, muni_sql)

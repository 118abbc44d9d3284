SELECT fecha, empresa, linea, tipo_transporte, provincia, municipio, cantidad, dato_preliminar,
       update_id
FROM revised_rides

SELECT fecha, empresa, linea, tipo_transporte, provincia, municipio, cantidad FROM landed_rides

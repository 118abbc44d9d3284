SELECT fecha, empresa, linea, tipo_transporte, provincia, municipio, cantidad
FROM rides
WHERE fecha = '2024-01-15'

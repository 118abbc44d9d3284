SELECT fecha, empresa, linea, provincia, municipio, update_id, cantidad, dato_preliminar, versions
FROM winners

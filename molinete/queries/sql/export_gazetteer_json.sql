SELECT id, nombre, provincia_id, provincia_nombre, categoria, centroide_lat, centroide_lon
FROM records

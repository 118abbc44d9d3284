SELECT provincia, municipio, lat, lon, fecha, tmax, tmin, precip, viento
FROM stored
WHERE fecha BETWEEN '2024-02-01' AND '2024-02-29'

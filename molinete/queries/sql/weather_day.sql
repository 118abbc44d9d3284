SELECT prov AS provincia, muni AS municipio, lat, lon, fecha, tmax, tmin, precip, viento
FROM (SELECT DISTINCT provincia, municipio, prov, muni FROM rides WHERE fecha = '2024-01-15')
JOIN centroids USING (prov, muni)
JOIN answered USING (lat, lon)
WHERE start_date = '2024-01-15' AND end_date = start_date AND position = 1

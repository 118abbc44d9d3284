SELECT provincia, municipio, lat, lon, fecha, tmax, tmin, precip, viento
FROM spelled
JOIN centroids USING (prov, muni)
JOIN year_readings USING (lat, lon)

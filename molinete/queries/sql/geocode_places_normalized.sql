SELECT s.prov AS provincia, s.muni AS municipio, lat, lon
FROM spelled s
JOIN centroids c ON s.prov IS NOT DISTINCT FROM c.prov AND s.muni IS NOT DISTINCT FROM c.muni

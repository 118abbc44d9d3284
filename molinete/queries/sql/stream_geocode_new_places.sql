SELECT DISTINCT prov AS provincia, muni AS municipio, lat, lon
FROM spelled LEFT JOIN points USING (prov, muni)
WHERE prov IS NOT NULL AND muni IS NOT NULL

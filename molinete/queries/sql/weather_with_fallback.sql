WITH located AS (
    SELECT prov, muni, coalesce(p.lat, c.lat) AS lat, coalesce(p.lon, c.lon) AS lon,
           CASE WHEN p.lat IS NULL THEN 'provincia' ELSE 'municipio' END AS coord_source
    FROM (SELECT DISTINCT prov, muni FROM rides)
    LEFT JOIN points p USING (prov, muni)
    LEFT JOIN capital_points c USING (prov)
)
SELECT prov AS provincia, muni AS municipio, lat, lon, fecha, tmax, tmin, precip, viento,
       coord_source
FROM located JOIN year_readings USING (lat, lon)

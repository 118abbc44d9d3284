SELECT provincia, municipio, prov AS prov_key, muni AS muni_key, count(*) AS n_rows,
       count(*) OVER (PARTITION BY prov, muni) AS spellings
FROM rides
GROUP BY provincia, municipio, prov, muni

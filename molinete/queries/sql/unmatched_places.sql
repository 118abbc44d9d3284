SELECT provincia, municipio, count(*) AS n_rows, sum(cantidad)::BIGINT AS trips
FROM rides r
ANTI JOIN centroids c ON r.prov IS NOT DISTINCT FROM c.prov AND r.muni IS NOT DISTINCT FROM c.muni
GROUP BY ALL

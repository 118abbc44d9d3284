SELECT prov AS provincia, muni AS municipio, lat, lon
FROM gazetteer
WHERE page_id IN (SELECT max(page_id) FROM pages GROUP BY listing_id, inicio)

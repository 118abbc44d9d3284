(SELECT DISTINCT 'ridership' AS source, provincia, municipio FROM ridership_raw
 ORDER BY provincia NULLS LAST, municipio NULLS LAST LIMIT 10)
UNION ALL
(SELECT DISTINCT 'weather', provincia, municipio FROM weather_stored
 ORDER BY provincia NULLS LAST, municipio NULLS LAST LIMIT 10)

SELECT name, unaccented, folded, lower(stripped) AS lowered, spanish, sql_key
FROM names
WHERE name IN (SELECT unnest([provincia, municipio]) FROM ridership_raw
               UNION SELECT unnest([provincia, municipio]) FROM weather_stored
               UNION SELECT unnest([provincia, municipio]) FROM weather_lookups)

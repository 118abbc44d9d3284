SELECT provincia, municipio, lat, lon,
       CASE WHEN lat IS NULL THEN NULL WHEN listed THEN 'provincia' ELSE 'municipio' END
           AS coord_source
FROM fallback_places

SELECT lookup_id, id AS municipio_id, nombre, lat, lon,
       CASE WHEN nombre IS NULL THEN 'not_found'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_centroid' END AS error
FROM questions

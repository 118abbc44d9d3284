WITH outcomes AS (
    SELECT q.*, tmaxs[1] AS tmax, tmins[1] AS tmin,
           CASE WHEN nombre IS NULL THEN 'not_found'
                WHEN q.lat IS NULL OR q.lon IS NULL THEN 'no_centroid'
                WHEN fecha IS NULL THEN 'bad_date'
                WHEN response_id IS NULL THEN 'request_failed'
                WHEN coalesce(len(times) * len(tmaxs) * len(tmins), 0) = 0 THEN 'no_data'
           END AS error
    FROM questions q
    LEFT JOIN responses r ON r.lat = q.lat AND r.lon = q.lon AND r.tz = q.tz
        AND start_date = fecha AND end_date = fecha AND is_latest
)
SELECT lookup_id, provincia, nombre AS municipio, id AS municipio_id, fecha::VARCHAR AS fecha,
       CASE WHEN error IS NULL THEN tmax END AS tmax, CASE WHEN error IS NULL THEN tmin END AS tmin,
       lat, lon, tz AS timezone, error
FROM outcomes

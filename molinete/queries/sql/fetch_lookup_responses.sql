WITH place_requests AS (
    SELECT p.folded AS provincia, m.folded AS municipio, lat, lon, count(*) AS lookups,
           nombre IS NULL AS failed, id AS municipio_id
    FROM weather_lookups l
    JOIN questions USING (lookup_id)
    JOIN names p ON p.name = l.provincia
    JOIN names m ON m.name = l.municipio
    GROUP BY ALL
),
weather_requests AS (
    SELECT q.lat, q.lon, fecha, q.tz, count(*) AS lookups, body IS NULL AS failed, body
    FROM questions q
    LEFT JOIN responses r ON r.lat = q.lat AND r.lon = q.lon AND r.tz = q.tz
        AND start_date = fecha AND end_date = fecha AND is_latest
    WHERE q.lat IS NOT NULL AND q.lon IS NOT NULL AND fecha IS NOT NULL
    GROUP BY ALL
)
SELECT service, provincia, municipio, lat, lon, fecha, tz, lookups, failed, municipio_id, body
FROM (SELECT 'place' AS service, * FROM place_requests
      UNION ALL BY NAME
      SELECT 'weather' AS service, * FROM weather_requests)

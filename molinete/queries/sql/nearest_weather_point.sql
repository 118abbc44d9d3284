WITH uncovered AS (
    SELECT * FROM points SEMI JOIN spelled USING (prov, muni) ANTI JOIN stored USING (prov, muni)
),
candidates AS (
    SELECT DISTINCT lat AS near_lat, lon AS near_lon
    FROM weather_stored
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
-- A degree of latitude is over 100 km long.
pairs AS (
    SELECT prov, muni, near_lat, near_lon,
           2 * 6371 * asin(sqrt(sin(radians(near_lat - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(near_lat)) * sin(radians(near_lon - lon) / 2) ^ 2))
               AS distance_km
    FROM uncovered JOIN candidates ON near_lat BETWEEN lat - 1 AND lat + 1
)
SELECT prov AS provincia, muni AS municipio, near_lat, near_lon, distance_km
FROM uncovered LEFT JOIN (SELECT * FROM pairs WHERE distance_km <= 100) USING (prov, muni)
QUALIFY row_number() OVER (PARTITION BY prov, muni ORDER BY distance_km, near_lat, near_lon) = 1

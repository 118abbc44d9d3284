WITH uncovered AS (
    SELECT prov, muni, fecha,
           fecha - row_number() OVER (PARTITION BY prov, muni ORDER BY fecha)::INT AS run
    FROM (SELECT DISTINCT prov, muni, fecha FROM rides)
    LEFT JOIN weather USING (prov, muni, fecha)
    WHERE prov IS NOT NULL AND muni IS NOT NULL AND fecha IS NOT NULL
      AND (tmax IS NULL OR tmin IS NULL OR precip IS NULL OR viento IS NULL)
)
SELECT prov AS provincia, muni AS municipio, min(fecha) AS start_date, max(fecha) AS end_date,
       count(*)::INT AS n_days
FROM uncovered
GROUP BY prov, muni, run

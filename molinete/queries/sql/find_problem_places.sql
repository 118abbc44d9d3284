WITH covered AS (
    SELECT lat, lon, fecha FROM year_readings
    WHERE is_first AND coalesce(tmax, tmin, precip, viento) IS NOT NULL
),
replied AS (
    SELECT DISTINCT lat, lon, true AS has_reply FROM responses
    WHERE start_date = '2024-01-01' AND end_date = '2024-12-31'
      AND tz = 'America/Argentina/Mendoza'
),
spare AS (
    SELECT DISTINCT prov, fecha, true AS rescued FROM capital_points JOIN covered USING (lat, lon)
)
SELECT prov AS provincia, muni AS municipio,
       CASE WHEN prov IS NULL OR muni IS NULL THEN 'no_name'
            WHEN is_known IS NULL THEN 'not_found'
            WHEN lat IS NULL THEN 'no_centroid'
            WHEN has_reply IS NULL THEN 'no_response'
            ELSE 'no_data' END AS reason,
       count(*) AS missing_rows, coalesce(sum(cantidad), 0)::BIGINT AS missing_trips,
       count(rescued) AS rescued_rows,
       coalesce(muni IN (SELECT folded FROM fallback_names f JOIN names ON name = f.municipio),
                false) AS listed
FROM rides
LEFT JOIN (SELECT DISTINCT prov, muni, true AS is_known FROM gazetteer) USING (prov, muni)
LEFT JOIN points USING (prov, muni)
LEFT JOIN replied USING (lat, lon)
LEFT JOIN spare USING (prov, fecha)
ANTI JOIN covered USING (lat, lon, fecha)
WHERE year(fecha) = 2024
GROUP BY prov, muni, reason

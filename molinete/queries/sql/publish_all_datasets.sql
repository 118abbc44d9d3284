WITH day_rides AS (SELECT * FROM landed_rides WHERE fecha = '2024-01-15'),
day_weather AS (
    SELECT fecha, coalesce(tmax, tmin, precip, viento) AS measure
    FROM (SELECT DISTINCT provincia, municipio, prov, muni FROM day_rides)
    JOIN centroids USING (prov, muni)
    JOIN answered USING (lat, lon)
    WHERE start_date = '2024-01-15' AND end_date = start_date AND position = 1
),
year_weather AS (
    SELECT lat, lon, fecha, coalesce(tmax, tmin, precip, viento) AS measure
    FROM year_readings WHERE is_first
),
datasets AS (
    SELECT 'enrich_year' AS job, provincia AS spelled, prov, fecha, cantidad, measure
    FROM landed_rides
    LEFT JOIN points USING (prov, muni)
    LEFT JOIN year_weather USING (lat, lon, fecha)
    UNION ALL
    SELECT 'enrich_year_with_fallback', provincia, r.prov, fecha, cantidad, measure
    FROM landed_rides r
    LEFT JOIN fallback_places USING (provincia, municipio)
    LEFT JOIN year_weather USING (lat, lon, fecha)
    UNION ALL
    SELECT 'enrich_single_day', provincia, prov, fecha, cantidad, measure
    FROM day_rides LEFT JOIN day_weather USING (fecha)
)
SELECT job, if(spelled IS NULL, NULL, prov) AS provincia, count(*) AS n_rows,
       sum(cantidad)::BIGINT AS trips, count(measure) AS weather_rows, count(flag) AS holiday_rows
FROM datasets LEFT JOIN holidays USING (fecha)
GROUP BY ALL

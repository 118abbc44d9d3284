WITH fetched AS (
    SELECT * FROM points JOIN year_readings USING (lat, lon) WHERE is_first AND fecha IS NOT NULL
)
SELECT prov AS provincia, muni AS municipio, fecha,
       coalesce(f.tmax, w.tmax) AS tmax, coalesce(f.tmin, w.tmin) AS tmin,
       coalesce(f.precip, w.precip) AS precip, coalesce(f.viento, w.viento) AS viento,
       CASE WHEN response_id IS NULL THEN 'old' WHEN weather_rows IS NULL THEN 'new'
            ELSE 'both' END AS origin
FROM weather w FULL JOIN fetched f USING (prov, muni, fecha)

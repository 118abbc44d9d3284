WITH errors AS (
    SELECT prov AS provincia, w.tmax - f.tmax AS tmax, w.tmin - f.tmin AS tmin,
           w.precip - f.precip AS precip, w.viento - f.viento AS viento
    FROM weather w
    JOIN points USING (prov, muni)
    JOIN year_readings f USING (lat, lon, fecha)
    WHERE is_first
)
SELECT provincia, measure, count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae,
       max(abs(miss)) AS worst
FROM errors UNPIVOT (miss FOR measure IN (tmax, tmin, precip, viento))
GROUP BY ALL

SELECT prov AS provincia, month, count(*) AS n_rows, count(weather_rows) AS rows_matched,
       count(*) FILTER (measured) AS rows_measured, coalesce(sum(cantidad), 0)::BIGINT AS trips,
       coalesce(sum(cantidad) FILTER (measured), 0)::BIGINT AS trips_measured
FROM rides
LEFT JOIN (SELECT *, coalesce(tmax, tmin, precip, viento) IS NOT NULL AS measured FROM weather)
    USING (prov, muni, fecha)
GROUP BY prov, month

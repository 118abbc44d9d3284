SELECT measure, (SELECT count(*) FROM ridership_raw) AS total_rows, count(x) AS n, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS q25,
       quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS maximum
FROM (SELECT unnest(['tmax', 'tmin', 'precip', 'viento']) AS measure)
LEFT JOIN (UNPIVOT (SELECT tmax, tmin, precip, viento
                    FROM rides JOIN weather USING (fecha, prov, muni))
           ON COLUMNS(*) INTO NAME measure VALUE x) USING (measure)
GROUP BY measure

SELECT provincia, municipio, measure, count(*)::INT AS n_days,
       CASE WHEN count(*) >= 3 AND count(DISTINCT trips) > 1 AND count(DISTINCT x) > 1
            THEN corr(trips, x) END AS correlation
FROM place_days UNPIVOT (x FOR measure IN (tmax, tmin, precip, viento))
WHERE weekday <= 5 AND NOT is_holiday
GROUP BY ALL

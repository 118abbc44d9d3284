WITH days_off AS (
    SELECT fecha, fecha - row_number() OVER (ORDER BY fecha)::INT AS run
    FROM (SELECT unnest(generate_series(min(fecha) - 7, max(fecha) + 7, INTERVAL 1 DAY))::DATE
                     AS fecha
          FROM holidays)
    WHERE isodow(fecha) >= 6 OR fecha IN (SELECT fecha FROM holidays)
),
long_days AS (
    SELECT fecha, min(fecha) OVER spell AS start_date, max(fecha) OVER spell AS end_date
    FROM days_off
    WINDOW spell AS (PARTITION BY run)
    QUALIFY count(*) OVER spell >= 3
),
ordinary AS (
    SELECT provincia, municipio, avg(trips) AS weekend_mean
    FROM place_days ANTI JOIN long_days USING (fecha)
    WHERE weekday >= 6
    GROUP BY ALL
)
SELECT provincia, municipio, start_date, end_date, count(*)::INT AS n_days,
       avg(trips) AS mean_trips, weekend_mean,
       CASE WHEN weekend_mean > 0 THEN mean_trips / weekend_mean END AS ratio
FROM place_days
JOIN long_days USING (fecha)
LEFT JOIN ordinary USING (provincia, municipio)
GROUP BY provincia, municipio, start_date, end_date, weekend_mean

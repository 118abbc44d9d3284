WITH calendar AS (
    SELECT fecha,
           coalesce(string_agg(DISTINCT tipo_feriado, ',' ORDER BY tipo_feriado), '') AS tipos
    FROM holidays
    GROUP BY fecha
)
SELECT d.provincia, d.fecha, tipos, d.trips, count(o.trips)::INT AS baseline_days,
       avg(o.trips) AS baseline, CASE WHEN baseline > 0 THEN d.trips / baseline END AS ratio
FROM province_days d
JOIN calendar USING (fecha)
LEFT JOIN (SELECT * FROM province_days ANTI JOIN calendar USING (fecha)) o
    ON o.provincia = d.provincia AND abs(o.fecha - d.fecha) IN (7, 14, 21, 28)
GROUP BY d.provincia, d.fecha, tipos, d.trips

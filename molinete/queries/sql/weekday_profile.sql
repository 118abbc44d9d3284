WITH ordinary AS (
    SELECT *, avg(trips) OVER (PARTITION BY provincia, municipio) AS overall
    FROM place_days
    WHERE NOT is_holiday
)
SELECT provincia, municipio, weekday, count(*)::INT AS n_days, avg(trips) AS mean_trips,
       CASE WHEN overall > 0 THEN avg(trips) / overall END AS weekday_index
FROM ordinary
GROUP BY provincia, municipio, weekday, overall

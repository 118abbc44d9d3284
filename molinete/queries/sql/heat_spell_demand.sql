WITH hot AS (
    SELECT prov AS provincia, muni AS municipio, fecha, tmax,
           fecha - row_number() OVER (PARTITION BY prov, muni ORDER BY fecha)::INT AS run
    FROM weather
    WHERE tmax >= 30
),
paired AS (
    SELECT provincia, municipio, d.fecha, d.trips AS that_day, e.trips AS week_before
    FROM place_days d
    JOIN (SELECT provincia, municipio, fecha + 7 AS fecha, trips FROM place_days) e
        USING (provincia, municipio, fecha)
)
SELECT provincia, municipio, min(fecha) AS start_date, max(fecha) AS end_date,
       max(tmax) AS peak_tmax, count(that_day)::INT AS paired_days,
       coalesce(sum(that_day), 0)::BIGINT AS trips,
       coalesce(sum(week_before), 0)::BIGINT AS trips_week_before
FROM hot LEFT JOIN paired USING (provincia, municipio, fecha)
GROUP BY provincia, municipio, run
HAVING count(*) >= 3

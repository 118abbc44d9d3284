WITH counted AS (
    SELECT prov, muni, fecha, ridership_rows, trips, coalesce(w.weather_rows, 0) AS weather_rows,
           (SELECT count(*) FROM holidays h WHERE h.fecha = r.fecha) AS holiday_rows
    FROM (SELECT prov, muni, fecha, count(*) AS ridership_rows, coalesce(sum(cantidad), 0) AS trips
          FROM rides
          WHERE prov IS NOT NULL AND muni IS NOT NULL AND fecha IS NOT NULL
          GROUP BY ALL) r
    LEFT JOIN weather w USING (prov, muni, fecha)
)
SELECT prov AS provincia, muni AS municipio, fecha, ridership_rows, weather_rows, holiday_rows,
       ridership_rows * (factor - 1) AS extra_rows, (trips * (factor - 1))::BIGINT AS extra_trips
FROM (SELECT *, greatest(weather_rows, 1) * greatest(holiday_rows, 1) AS factor FROM counted)
WHERE factor > 1

SELECT provincia, is_holiday::INT AS is_feriado, (floor(tmax / 5) * 5)::INT AS temp_band,
       CASE WHEN precip < 1 THEN 'dry' WHEN precip < 10 THEN 'light'
            WHEN precip >= 10 THEN 'heavy' END AS rain_band,
       count(*) AS place_days, sum(trips)::BIGINT AS trips, avg(trips) AS mean_trips
FROM place_days
GROUP BY ALL

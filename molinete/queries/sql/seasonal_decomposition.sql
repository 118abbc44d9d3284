WITH trended AS (
    SELECT *, CASE WHEN count(*) OVER week = 7 AND avg(trips) OVER week > 0
                   THEN avg(trips) OVER week END AS trend
    FROM place_days
    WINDOW week AS (PARTITION BY provincia, municipio ORDER BY fecha
                    RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING)
)
SELECT *, CASE WHEN seasonal > 0 THEN trips / (trend * seasonal) END AS remainder
FROM (SELECT provincia, municipio, fecha, trips, trend,
             avg(trips / trend) OVER (PARTITION BY provincia, municipio, weekday) AS seasonal
      FROM trended)

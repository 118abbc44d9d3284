WITH working AS (
    SELECT *, avg(trips) FILTER (precip < 1) OVER (PARTITION BY provincia, municipio, month) AS dry
    FROM place_days
    WHERE weekday <= 5 AND NOT is_holiday
)
SELECT provincia, municipio, count(*)::INT AS wet_days, sum(trips)::BIGINT AS wet_trips,
       sum(dry) AS expected_trips,
       CASE WHEN expected_trips > 0 THEN wet_trips / expected_trips END AS ratio
FROM working
WHERE precip >= 1 AND dry IS NOT NULL
GROUP BY provincia, municipio

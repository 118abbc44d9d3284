WITH months AS (
    SELECT provincia, municipio, month, count(*)::INT AS n_days, sum(trips)::BIGINT AS trips,
           avg(trips) AS daily_mean
    FROM place_days
    GROUP BY ALL
)
SELECT m.*, CASE WHEN p.daily_mean > 0 THEN m.daily_mean / p.daily_mean END AS growth_ratio,
       rank() OVER (PARTITION BY m.provincia, m.month ORDER BY m.trips DESC)::INT AS province_rank
FROM months m
LEFT JOIN months p ON p.provincia = m.provincia AND p.municipio = m.municipio
    AND p.month = m.month - INTERVAL 1 MONTH

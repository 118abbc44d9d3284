SELECT empresa, sum(cantidad)::BIGINT AS trips, sum(sum(cantidad)) OVER ()::BIGINT AS total_trips
FROM rides
WHERE empresa IS NOT NULL AND cantidad > 0
GROUP BY empresa
QUALIFY trips * 100 >= total_trips

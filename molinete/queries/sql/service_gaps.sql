SELECT empresa, linea, previous + 1 AS gap_start, fecha - 1 AS gap_end,
       (fecha - previous - 1)::INT AS n_days
FROM (SELECT empresa, linea, fecha,
             lag(fecha) OVER (PARTITION BY empresa, linea ORDER BY fecha) AS previous
      FROM rides
      WHERE empresa IS NOT NULL AND linea IS NOT NULL AND fecha IS NOT NULL AND cantidad > 0)
WHERE n_days >= 3

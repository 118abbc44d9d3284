SELECT provincia, municipio, fecha, CASE WHEN trips > usual THEN 'peak' ELSE 'drop' END AS kind,
       trips, usual, tmax, precip, is_holiday::INT AS is_feriado
FROM (SELECT *, median(trips) OVER (PARTITION BY provincia, municipio, weekday) AS usual
      FROM place_days)
WHERE usual > 0 AND (trips >= 1.5 * usual OR trips <= 0.5 * usual)

SELECT dia_transporte, nombre_empresa, linea, amba, tipo_transporte, jurisdiccion, provincia,
       municipio, cantidad, dato_preliminar, reason, count(*) - (reason = 'repeat')::INT AS rejected
FROM (SELECT *, CASE WHEN fecha IS NULL THEN 'bad_date'
                     WHEN year(fecha) <> 2024 THEN 'outside_year'
                     WHEN provincia IS NULL OR municipio IS NULL THEN 'no_place'
                     WHEN empresa IS NULL OR linea IS NULL THEN 'no_route'
                     WHEN cantidad IS NULL OR cantidad < 0 THEN 'bad_count'
                     ELSE 'repeat' END AS reason
      FROM rides)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11
HAVING rejected > 0

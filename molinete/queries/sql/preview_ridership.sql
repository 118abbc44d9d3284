WITH numbered AS (
    SELECT row_number() OVER (ORDER BY fecha NULLS FIRST, empresa NULLS FIRST, linea NULLS FIRST,
                                       tipo_transporte NULLS FIRST, provincia NULLS FIRST,
                                       municipio NULLS FIRST, cantidad NULLS FIRST) AS row_no,
           greatest(count(*) OVER () - 5, 0) AS before_tail,
           fecha, empresa, linea, tipo_transporte, provincia, municipio, cantidad
    FROM rides
)
SELECT 'head' AS side, row_no::INT AS position, * EXCLUDE (row_no, before_tail)
FROM numbered WHERE row_no <= 5
UNION ALL
SELECT 'tail', (row_no - before_tail)::INT, * EXCLUDE (row_no, before_tail)
FROM numbered WHERE row_no > before_tail

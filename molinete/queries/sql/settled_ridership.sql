SELECT fecha, empresa, linea, provincia, municipio, cantidad, is_final,
       count(*) OVER one_count AS n_rows,
       coalesce(sum(cantidad) OVER one_count - cantidad, 0)::BIGINT AS excess_trips
FROM (SELECT *, cantidad IS NOT NULL AND dato_preliminar IS NOT DISTINCT FROM 'NO' AS is_final
      FROM rides
      WHERE fecha IS NOT NULL)
WINDOW one_count AS (PARTITION BY fecha, empresa, linea, provincia, municipio)
QUALIFY row_number() OVER (one_count ORDER BY is_final DESC, cantidad DESC NULLS LAST) = 1

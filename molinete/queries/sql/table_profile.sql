WITH cells AS (
    SELECT 'ridership_raw' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM ridership_raw)
          ON COLUMNS(*) INTO NAME column_name VALUE missing)
    UNION ALL
    SELECT 'weather_stored', *
    FROM (UNPIVOT (SELECT COLUMNS('provincia|municipio|fecha') IS NULL,
                          coalesce(isnan(COLUMNS('lat|lon|tmax|tmin|precip|viento')), true)
                   FROM weather_stored)
          ON COLUMNS(*) INTO NAME column_name VALUE missing)
)
SELECT table_name, column_name, ordinal_position::INT AS position,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       count(missing) AS n_rows, count(*) FILTER (missing) AS n_missing
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('ridership_raw', 'weather_stored')
GROUP BY ALL

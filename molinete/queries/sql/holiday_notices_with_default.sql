SELECT anio, record_no::INT AS record_no, n_records::INT AS n_records, false AS used_default,
       coalesce(nombre, 'null') || ' falls on ' || coalesce(fecha, 'null') || '! Hello! :)'
           AS notice
FROM holiday_records
UNION ALL
SELECT anio, 1, 1, true, 'Inicio de año falls on ' || anio || '-01-01! Hello! :)'
FROM holiday_responses
WHERE CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) <> 'ARRAY' ELSE true END

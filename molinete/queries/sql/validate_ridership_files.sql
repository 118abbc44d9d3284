WITH checked AS (
    SELECT f.*,
           ['DIA_TRANSPORTE', 'NOMBRE_EMPRESA', 'LINEA', 'AMBA', 'TIPO_TRANSPORTE', 'JURISDICCION',
            'PROVINCIA', 'MUNICIPIO', 'CANTIDAD', 'DATO_PRELIMINAR'] AS expected,
           coalesce(header, []) AS found,
           (SELECT count(*) FROM file_lines l WHERE l.file_id = f.file_id AND line_no > 1)
               AS n_lines,
           (SELECT count(*) FROM sound_lines l WHERE l.file_id = f.file_id) AS n_sound
    FROM ridership_files f LEFT JOIN headers USING (file_id)
),
compared AS (
    SELECT *, list_filter(expected, lambda name: NOT list_contains(found, name)) AS missing,
              list_filter(found, lambda name: NOT list_contains(expected, name)) AS extra
    FROM checked
)
SELECT file_id,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_columns,
       n_lines AS data_lines, n_lines - n_sound AS bad_lines, len(missing) = 0 AS strict_ok,
       list_has_all(['AMBA', 'JURISDICCION', 'DATO_PRELIMINAR'], missing) AS lenient_ok,
       (SELECT min(o.file_id) FROM ridership_files o
        WHERE o.csv_text = c.csv_text AND o.file_id < c.file_id) AS copy_of
FROM compared c

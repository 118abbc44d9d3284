WITH cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS cell
    FROM sound_lines
),
header_fields AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name
    FROM headers
)
SELECT file_id, position, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '-?\d+'))
                 AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d?-\d\d?'))
                 AND count(try_cast(cell AS DATE)) = count(cell) THEN 'date'
            ELSE 'string' END AS inferred_type
FROM header_fields LEFT JOIN cells USING (file_id, position)
GROUP BY ALL

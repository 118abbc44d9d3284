WITH delivered_names AS (
    SELECT name, lower(strip_accents(array_to_string(list_transform(
               string_split(regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), lambda c:
               CASE WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248)
                    WHEN unicode(c) = 160 THEN ' ' ELSE c END), ''))) AS folded
    FROM (SELECT DISTINCT unnest([provincia, municipio]) AS name FROM delivered)
),
per_file AS (
    SELECT fecha, empresa, linea, p.folded AS prov, m.folded AS muni, file_id, received_at,
           sum(cantidad)::BIGINT AS reported
    FROM delivered
    JOIN ridership_files USING (file_id)
    JOIN delivered_names p ON p.name = provincia
    JOIN delivered_names m ON m.name = municipio
    WHERE fecha IS NOT NULL AND empresa IS NOT NULL AND linea IS NOT NULL AND cantidad IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT fecha, empresa, linea, prov, muni, sum(cantidad)::BIGINT AS published
    FROM rides GROUP BY ALL
)
SELECT fecha, empresa, linea, prov AS provincia, muni AS municipio, file_id, reported, published,
       reported - published AS difference,
       CASE WHEN published IS NULL THEN 'unpublished'
            WHEN published = reported THEN 'equal' ELSE 'differs' END AS status
FROM per_file LEFT JOIN totals USING (fecha, empresa, linea, prov, muni)
QUALIFY row_number() OVER (PARTITION BY fecha, empresa, linea, prov, muni
                           ORDER BY received_at DESC, file_id DESC) = 1
